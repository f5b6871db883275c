"""Shelfscope: stock, sale and order analytics for a grocery network, written as Spark jobs.

The package computes product availability across stores and a central hub, purchase
correction factors, order lifecycle effects, priced quotes and stock batch validation.
Every operator is a function from DataFrames to DataFrames; the ``plans`` package wires
them to tables on disk and the ``streaming`` package runs the incremental variants.
"""

__version__ = "0.1.0"
