"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the corpus directory. Every stage except the last preserves the document schema.

    spark-submit corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallylake.llm import queries
from tallylake.llm.corpus import read_corpus, workspace
from tallylake.llm.repeats import remove_repeats
from tallylake.llm.simhash import drop_near_duplicates
from tallylake.session import build_session
from tallylake.sources.files import materialize, storing_job


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus's `labels` table."""
    model = queries.fit_production_model(docs, read_corpus(spark, sf_dir, "labels"))
    return model.filter(docs, queries.QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long repeated substrings and word sequences, and drop documents left empty."""
    return remove_repeats(docs, queries.MIN_REPEAT_BYTES, queries.MIN_REPEAT_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the source mix, with the selected words."""
    return queries.build_production_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including repeated documents, into sequences."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_text),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's `documents` table, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    intermediates = []
    with workspace(spark) as scratch:
        for _, stage in STAGES:
            with storing_job(spark):
                docs = scratch.materialize(stage(spark, docs, sf_dir))
            scratch.release(*intermediates)
            intermediates = [docs]
        return materialize(docs)


def main() -> None:
    """Run the pipeline on a corpus directory and write the packing layout."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder to write the result to, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
