"""Intermediate results that several later steps read."""

from pyspark.sql import DataFrame

from kabusieve.workspace import run_folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    The copy cuts the lineage and survives lost executors, because it lies in
    the storage that all of them share.
    """
    path = run_folder(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
