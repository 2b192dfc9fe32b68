"""vitrine: catalogue and delivery-pipeline analytics as Spark DataFrame jobs.

The package is split by role:

* ``vitrine.sources``   typed readers, JSON record export and catalogue checkpoints
* ``vitrine.functions`` reusable Column expressions (text, JSON values, money, time)
* ``vitrine.operators`` DataFrame-in, DataFrame-out operators, one module per domain
* ``vitrine.plans``     runnable jobs of the form ``job(spark, root)`` over a table folder
* ``vitrine.streaming`` Structured Streaming versions of the continuous flows
"""

__version__ = "0.1.0"
