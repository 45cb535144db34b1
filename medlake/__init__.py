"""medlake: public drug data as Spark DataFrame transformations.

The library loads drug directories, terminology releases, label documents,
saved web-service responses, price surveys and hospital cost reports, and turns
them into analysis tables: standardised package codes, parsed pack sizes,
terminology graphs resolved to products and ingredients, price histories and
data-quality reports.

Layout:

* ``functions``  column expressions (package codes, trade item numbers, calendars)
* ``sources``    readers for the raw tables, delimited files, saved responses and documents
* ``operators``  DataFrame-to-DataFrame transformations, one domain per module
* ``plans``      jobs that read a folder of tables and produce a published table
* ``streaming``  incremental versions of jobs fed by Structured Streaming
"""

__version__ = "0.1.0"
