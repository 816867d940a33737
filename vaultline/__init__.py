"""vaultline: change-data-capture feeds to a Data Vault warehouse and retail reports, on Spark.

The library decodes, deduplicates and archives change records, loads them into
Data Vault 2.0 hubs, links and type-2 satellites from a declarative model (in
batch or with Structured Streaming), audits the result and builds purchase,
warehouse-delivery and cohort-retention reports.  Every step is a DataFrame or
Spark SQL operation.
"""

__version__ = "0.1.0"
