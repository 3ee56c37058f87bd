"""ledgerlake: a Spark-native payments staging and daily-mart engine.

Transactions and exchange rates arrive as delimited files in a landing folder
or as JSON records on a message topic.  They are staged as typed tables,
converted to dollars at the same day's rate and summarised in a daily mart of
dollar volume, transaction count, distinct receiving accounts and
transactions per account.

Layout:

* ``functions``  - column expressions (dates, numbers, names, parsers)
* ``sources``    - readers: staged tables, message topic, landing folder, JDBC
* ``operators``  - DataFrame -> DataFrame transforms (conversion, metrics, ...)
* ``sinks``      - writers: staging layouts, mart merge, JDBC append
* ``plans``      - runnable jobs over a folder of tables, ``fn(spark, folder)``
* ``streaming``  - Structured Streaming jobs over the topic and landing folder
"""

__version__ = "0.1.0"
