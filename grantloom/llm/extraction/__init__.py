"""Main-text extraction from web pages using per-host wrapper induction.

A wrapper is a union-free regular expression over a page's tags and text nodes (Crescenzi, Mecca and Merialdo,
"RoadRunner", 2001). `markup` parses pages, `wrappers` aligns them, `content` separates article text from
template text, and `pages` runs the pipeline on Spark.
"""
