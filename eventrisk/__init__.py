"""eventrisk: fraud and churn analytics on Spark.

The package turns raw event tables (mobile-money transfers, card events, bank-app
events, churn events and snapshots, anonymised card rows and model score logs)
into cleaned tables, leakage-free splits, per-entity history features, early
warning labels, sequences, fitted models and exact imbalanced-class metrics.

Layout:
    sources    reading tables with declared types, writing split and metric tables
    functions  column expressions shared by the operators (safe ratios, hashes, losses)
    operators  DataFrame-in, DataFrame-out building blocks
    plans      end-to-end jobs, one function per named query, taking (spark, data_dir)
    streaming  Structured Streaming versions of the history features and rules
"""

__version__ = "0.1.0"
