"""tidemark: a Spark-native data-quality engine.

Bronze tables are checked against a catalogue of quality rules, profiled,
cleaned into silver tables with a before-and-after log, and tested against
user rules whose violations accumulate in a gold history.  Every job is a
DataFrame plan; nothing but small control tables and one-row statistics
ever reaches the Spark driver.
"""

__version__ = "0.1.0"
