"""loglens: Spark-native batch and streaming jobs for web logs, mobility logs,
IP geolocation, word counts and typed records.

Every job is a function from DataFrames to a DataFrame, built from Spark SQL
expressions so that Catalyst can prune, push down and pre-aggregate.  Readers,
writers and the command line live apart from the transforms, so batch and
streaming code share the same operators.
"""

__version__ = "0.1.0"
