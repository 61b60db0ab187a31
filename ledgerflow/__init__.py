"""ledgerflow: a Spark-native ETL and analytics library for ledgers of money transfers.

Raw CSV deliveries land as a bronze table of six text columns, are typed into a
silver table, and are reduced to a gold table naming, for each user, the
counterparty with which the user moved the most money.  Around that pipeline sit
data-contract reports, delivery diagnostics, activity analytics, approximate
sketches, a connected-components job and streaming variants of the ingest.

Every operator is a function from DataFrame to DataFrame built from Spark
built-ins, so Catalyst plans, prunes and pushes down the whole chain.
"""

from ledgerflow import schemas

__all__ = ["schemas"]
