"""Scholarly-graph analytics on Spark.

Volumes of workshop proceedings hold papers; people author papers and edit
volumes; papers carry keywords.  This package turns crawled volume documents
(or the raw pages and paper texts they come from) into node and edge tables
and answers questions over them -- counts and rankings, search, ego networks,
communities, link prediction, embeddings and similarity -- as DataFrame jobs
that Catalyst plans and Spark distributes.
"""

__version__ = "0.1.0"
