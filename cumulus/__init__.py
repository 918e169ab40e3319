"""cumulus: Spark-native analytics for cloud-parcel experiment tables.

The package reduces simulator output (time steps and particles) to one row per
run, assembles and splits run datasets, scores the closed-form activation
baseline, calibrates it by ensemble Kalman inversion, trains emulators with
Spark ML, compares gridded column-model output, and does the incremental parts
with Structured Streaming.  Every operator is a DataFrame-to-DataFrame function;
``cumulus.plans`` wires them into jobs over a folder of Parquet tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "ml"]
