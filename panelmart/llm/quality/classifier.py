"""Filter documents by per-language perplexity thresholds, using a model trained on trusted text."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ln, percentile, pmod, struct, xxhash64

from panelmart.llm.documents import document_key, filter_by_id, text_column
from panelmart.llm.quality.perplexity import compute_perplexities
from panelmart.llm.quality.trigram_model import shard_count, train_model
from panelmart.llm.quality.vocabulary import learn_vocabulary
from panelmart.operators.joins import join_lookup
from panelmart.scratch import save_result, save_step, workspace


@dataclass(frozen=True)
class QualityConfig:
    """Quality filter settings. A language's threshold is `tolerance` times the `quantile` of its perplexities.

    A tolerance of 1 rejects a fixed fraction of every language, regardless of quality. A larger one rejects
    only outliers. `shard_words` controls the size of the model's shards.
    """

    quantile: float = 0.5
    tolerance: float = 8.0
    n_folds: int = 2
    shard_words: int = 1_000_000

    def __post_init__(self):
        if not 0 <= self.quantile <= 1 or self.tolerance <= 0 or self.n_folds < 2:
            raise ValueError(
                "need a quantile between 0 and 1, a positive tolerance and at least two folds"
            )


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with at least one good `quality` label and no bad-quality or `toxic` labels."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return filter_by_id(
        docs,
        doc_labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id"),
        "semi",
    )


def classify_quality(
    docs: DataFrame, trusted: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_tokens`, `perplexity`, the language's `threshold` and a `kept` flag per row.

    All of `trusted`, any DataFrame with a `text` column, is used for training. It may overlap `docs`: texts are
    hashed into folds, and each fold is scored by a model trained on the others to prevent data leakage.
    Quantiles are computed over all documents, with perplexities rounded to a precision of 0.1%.

    Null or blank texts have no perplexity and are rejected. Long texts are not truncated. Null languages form
    their own group. Rows that share an id are scored as one text; rows without an id are scored individually.
    Without trusted text, all documents with words are kept. Other columns are ignored; empty input gives no rows.
    """
    return _score_documents(docs, trusted, config).drop("key")


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that pass `classify_quality`, with all columns. Rows sharing an id pass or fail together."""
    rejected_keys = (
        _score_documents(docs, trusted, config).where("NOT kept").select("key")
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return filter_by_id(keyed_docs, rejected_keys, "anti").select("row.*")


def _score_documents(
    docs: DataFrame, trusted: DataFrame, config: QualityConfig
) -> DataFrame:
    spark = docs.sparkSession
    keyed_docs = docs.select(
        "doc_id", document_key().alias("key"), col("lang").cast("string"), text_column()
    )
    trusted = trusted.select(text_column())
    fold = pmod(xxhash64("text"), lit(config.n_folds))

    with workspace(spark, "quality") as work_dir:
        vocabulary = learn_vocabulary(trusted, work_dir)
        n_shards = shard_count(
            vocabulary.n_seen * (1 - 1 / config.n_folds), config.shard_words
        )
        fold_scores = []
        for fold_id in range(config.n_folds):
            with workspace(spark, "trigrams") as model_dir:
                model = train_model(
                    trusted.where(fold != fold_id), vocabulary, model_dir, n_shards
                )
                fold_scores.append(
                    save_step(
                        compute_perplexities(keyed_docs.where(fold == fold_id), model),
                        work_dir,
                    )
                )

        scored = keyed_docs.drop("text").join(
            reduce(DataFrame.union, fold_scores), "key", "left"
        )
        # Round to limit the number of distinct values the exact percentile keeps in memory.
        derived_columns = {
            "level": F.round(ln("perplexity"), 3),
            "language": struct("lang"),
        }
        scored = save_step(scored.withColumns(derived_columns), work_dir)
        log_threshold = percentile("level", config.quantile) + ln(lit(config.tolerance))
        thresholds = scored.groupBy("language").agg(log_threshold.alias("limit"))
        classified = join_lookup(scored, thresholds, ["language"], ["key"]).selectExpr(
            "doc_id",
            "key",
            "lang",
            "coalesce(n_tokens, 0) AS n_tokens",
            "perplexity",
            "exp(limit) AS threshold",
            "coalesce(level <= limit, false) AS kept",
        )
        return save_result(classified, "quality-verdicts")
