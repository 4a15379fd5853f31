"""mixgrid: DJ-mix catalog and music-library analytics on Spark DataFrames.

The package is organised by role:

* ``sources``   - fixed-schema readers for the catalog, library, audio, page and tempo tables
* ``functions`` - ``Column`` helpers (genre of a tag list, year of a title, file-name parts, ...)
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (catalog cleaning, library matching,
  ordering, reports, pages, audio, playlists, classification)
* ``plans``     - end-to-end jobs that take ``(spark, data_dir)``, read the tables and return results
* ``streaming`` - Structured Streaming jobs that keep derived tables current
"""

__version__ = "0.1.0"
