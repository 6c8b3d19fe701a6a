"""spendflow: a card-spend ETL and analytics library on Apache Spark.

Landing CSV lines are typed into a month-partitioned raw table, filtered and
renamed into a curated table, and aggregated into a monthly spend summary per
cardholder.  Every step is a DataFrame transformation, so Catalyst plans the
work and the same code runs on a laptop or a large cluster.
"""
