"""combofold: cross-validation datasets for drug-combination models, built on Spark.

The library turns a table of drug-combination experiments (two drugs, a cell
line, a response) and two wide feature tables (one row per drug, one row per
cell line) into k cross-validation folds. Each fold is written as a feature
matrix and a row-aligned metadata table. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a large cluster.

Modules:

- ``combofold.config``: column roles and build options.
- ``combofold.session``: session settings and the shared scratch folder.
- ``combofold.sources``: table readers, CSV reader/writer, fold writers.
- ``combofold.functions``: column expressions shared by the operators.
- ``combofold.operators``: cleaning, ranking, feature pruning, folds, sketches,
  reports and baselines, each a ``DataFrame -> DataFrame`` function.
- ``combofold.plans``: the dataset build and the named queries over a table
  folder.
- ``combofold.streaming``: incremental ingest and running aggregates.
"""

from combofold.config import BuildOptions, Roles

__all__ = ["BuildOptions", "Roles"]
