"""postscore: ingest social-media posts, clean their text, score them for likely
misinformation and report the scores, as batch and streaming Spark jobs.

The package is organised by role:

* ``functions`` - column expressions (text cleaning, keys, JSON, features, scores);
* ``sources``   - declared schemas and readers for listings, messages and tables;
* ``operators`` - DataFrame-to-DataFrame steps (selection, ingest, scoring, reports);
* ``streaming`` - Structured Streaming jobs built from the same steps;
* ``plans``     - end-to-end jobs that read tables from a folder and return a result.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
