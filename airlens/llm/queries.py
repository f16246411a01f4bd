"""Predefined queries that run each operator on its full input table, ``<data_dir>/<name>.parquet``.

The results include counts and digests for auditing a run. Models are trained on a split of the documents selected by a
checksum of the id; ``held_out`` flags the remaining documents, which can be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from airlens.llm import (
    katz,
    language,
    line_quality,
    near_duplicates,
    neighbours,
    packing,
    quality_model,
    repeats,
    secret_scan,
    segmentation,
    tokens,
)
from airlens.llm.texts import WORD_PATTERN

PACKING_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
GOOD_SCORE = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(
    spark: SparkSession, data_dir: str, *more: Column | str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *more)


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Flag documents in the held-out fold. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def line_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts, fraction of content lines, and whether it passes the quality filter."""
    docs = _read_documents(spark, data_dir)
    model = line_quality.fit_line_model(docs, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = line_quality.evaluate_document_quality(docs, model)
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share", "line_is_content"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language segments, training on 80% of the documents."""
    docs = _read_documents(spark, data_dir, "lang", _is_held_out(5, 0))
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "segments"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's removed word count and a digest of the remaining words."""
    retained_words = array_join(
        regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0), " "
    )
    deduplicated = repeats.remove_repeats(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(retained_words, 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 75% of the labels."""
    docs = _read_documents(spark, data_dir, "n_chars", _is_held_out(4, 2))
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(4, 2))
    scored = quality_model.score_quality(
        docs, quality_model.fit_quality_model(docs, train_labels, metadata=["n_chars"])
    )
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its token ids."""
    vocabulary = tokens.vocabulary_path(PACKING_VOCABULARY)
    plan = packing.plan_packing(
        tokens.tokenize(_read_documents(spark, data_dir), vocabulary, END_OF_DOCUMENT)
    )
    packed = plan.place(plan.pieces().withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, return the top 20 other embeddings by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors), vectors.filter(col("vec_id") % 20 == 0)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding counts for the three base rules, a digest of their spans, and all rules' spans."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return secret_scan.scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations, with token ids and a round-trip check."""
    vocabulary = segmentation.load_vocabulary(tokens.vocabulary_path(PIECE_VOCABULARY))
    return segmentation.encode_nbest(
        _read_documents(spark, data_dir), vocabulary
    ).select("doc_id", inline("segmentations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under Katz and unigram models trained on 6/7 of the documents."""
    docs = _read_documents(spark, data_dir)
    model = katz.fit_katz(docs.filter(~_is_held_out(7, 2)))
    train_tokens = (
        lit(model.estimates.train_tokens).cast("bigint").alias("train_tokens")
    )
    scored = katz.score_documents(docs, model)
    return scored.select(
        "doc_id",
        _is_held_out(7, 2),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard similarity >= 0.75 on five-word shingles) and flag the documents to keep."""
    return near_duplicates.near_duplicate_groups(_read_documents(spark, data_dir))
