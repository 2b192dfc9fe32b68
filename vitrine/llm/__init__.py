"""Operators that prepare web text for language-model training.

Each module holds one operator as a Spark job over DataFrames. Python work
runs on Arrow batches inside tasks; what crosses tasks goes through Spark's
joins and aggregations, and iterative jobs keep their steps as tables below
the shared checkpoint folder.
"""
