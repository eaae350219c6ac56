"""fieldbill: field-service ticket and invoice analytics on Apache Spark.

Suppliers submit field-service tickets to buyers; approved tickets are
invoiced.  This package ingests the nested ticket documents and the invoice
report rows, conforms them to fixed schemas, merges late and repeated versions
into current-state tables, and reports volume, value, dispute and cancellation
rates and turnaround per supplier, buyer, period and channel.

Every operator is a plain function from DataFrames to a DataFrame, so the
whole flow is one lazy plan that Catalyst optimises.  ``fieldbill.jobs`` holds
the runnable jobs, each taking a SparkSession and the folder of input tables.
"""

__all__ = ["jobs", "session"]
