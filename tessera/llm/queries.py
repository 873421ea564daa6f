"""The training-data operators applied to whole tables: functions of (spark, tables_dir).

Each reads its table in full and returns one row for each document (or piece, or neighbour).
Tokenizer files are found in the folder that TOKENIZER_DIR names unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    language_id,
    line_rules,
    mixing,
    near_duplicates,
    packed_tokens,
    packing,
    part_codes,
    ppm,
    projected_neighbours,
    quality_model,
    ranked_search,
    toxicity,
    url_filter,
)
from tessera.llm.sampling import bounded_sample, fold
from tessera.sources.storage import fresh_folder, materialize
from tessera.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def token_shards(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as packed token-id shards and return what the shards hold."""
    folder = fresh_folder(spark, "token-shards")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed_tokens.write_token_shards(documents(spark, tables_dir), folder, tokenizer, end_id=2)
    return packed_tokens.read_token_documents(spark, folder, with_ids=False)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece of a document lies."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(documents(spark, tables_dir), tokenizer, end_id=1, keep_ids=False)
    return pieces.drop("ids")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts over each document's text and whether line-first cleaning keeps it."""
    return line_rules.measure_lines(documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and which document of each group stays."""
    found = near_duplicates.near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


LABEL_FOLDS = 5
QUALITY_LEVEL = 0.3
TOXICITY_LEVEL = 0.5


def _labelled(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """(doc_id, label) of the documents that models may learn from, once each."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    labels = labels.where(F.col(label).isNotNull() & (fold("doc_id", LABEL_FOLDS) != 0))
    return labels.groupBy("doc_id").agg(F.max(label).alias(label))


def quality_classifier(spark: SparkSession, tables_dir: str) -> quality_model.QualityModel:
    """The quality model learned from good labelled documents and all documents outside fold 0.

    At most twice ``quality_model.SAMPLE_ROWS`` labelled documents are used.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text")
    good = _labelled(spark, tables_dir, "quality").where("quality = 1").select("doc_id")
    good = F.broadcast(bounded_sample(good, "doc_id", quality_model.SAMPLE_ROWS))
    return quality_model.fit_quality_model(docs.join(good, "doc_id"), docs.where(fold("doc_id", LABEL_FOLDS) != 0))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; fold 0 of the labels is never learned from."""
    model = quality_classifier(spark, tables_dir)
    scores = quality_model.score_quality(documents(spark, tables_dir), model)
    return _predicted(scores, QUALITY_LEVEL)


def _predicted(scores: DataFrame, level: float) -> DataFrame:
    held_out = F.coalesce(fold("doc_id", LABEL_FOLDS) == 0, F.lit(False))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= level).cast("int").alias("predicted")
    )


def toxicity_tagger(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model learned from labelled documents.

    At most twice ``toxicity.SAMPLE_ROWS`` documents of each kind are used.
    """
    labels = _labelled(spark, tables_dir, "toxic")
    kinds = [bounded_sample(labels.where(F.col("toxic") == x), "doc_id", toxicity.SAMPLE_ROWS) for x in (0, 1)]
    sample = F.broadcast(kinds[0].unionByName(kinds[1]))
    return toxicity.fit_toxicity_model(documents(spark, tables_dir).select("doc_id", "text").join(sample, "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; fold 0 of the labels is never learned from."""
    model = toxicity_tagger(spark, tables_dir)
    scores = toxicity.score_toxicity(documents(spark, tables_dir), model, with_spans=False)
    return _predicted(scores, TOXICITY_LEVEL)


def language_model(spark: SparkSession, tables_dir: str) -> language_id.LanguageModel:
    """The character models of all labelled languages.

    At most twice ``language_id.SAMPLE_ROWS`` documents of each language are used.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    docs = docs.where(F.col("lang").isNotNull() & (fold("doc_id", LABEL_FOLDS) != 0))
    sizes = docs.groupBy("lang").count()
    share = F.least(F.lit(1.0), language_id.SAMPLE_ROWS / F.col("count"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / (1 << 30)
    # One row for each language code.
    return language_id.fit_language_model(docs.join(F.broadcast(sizes), "lang").where(place < share))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; fold 0 of the documents is never learned from."""
    model = language_model(spark, tables_dir)
    found = language_id.identify_language(documents(spark, tables_dir), model)
    held_out = F.coalesce(fold("doc_id", LABEL_FOLDS) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document; fold 2 of 7 is never learned from."""
    docs = documents(spark, tables_dir)
    scores = ppm.score_texts(docs, docs.where(fold("doc_id", 7) != 2))
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    counts = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select("doc_id", held_out.alias("held_out"), *counts)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by cosine."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return projected_neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


#: The bulk crawl is one domain, everything else is curated; languages and domains have targets,
#: the sources of one language share evenly.
CRAWLED_SOURCES = ["src0"]
DOMAIN_WEIGHTS = {("crawl",): 0.3, ("curated",): 0.7}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
MAX_EPOCHS = 2


def mixed(docs: DataFrame) -> DataFrame:
    """Documents drawn so that their words follow the target weights of domains and languages."""
    domain = F.when(F.col("source").isin(CRAWLED_SOURCES), "crawl").otherwise("curated")
    levels = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    languages = {(*x, lang): weight for x in DOMAIN_WEIGHTS for lang, weight in LANGUAGE_WEIGHTS.items()}
    return mixing.mix_sources(docs, levels, DOMAIN_WEIGHTS | languages, max_epochs=MAX_EPOCHS)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the mixture draws, in which epoch."""
    return mixed(documents(spark, tables_dir)).select("doc_id", "lang", "source", "epoch")


URL_RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the url of every page is allowed: by rule, or by a model of the urls that rules decide."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a short code, with its error and that of all embeddings of its label."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding", "label")
    codebooks = part_codes.fit_codebooks(vectors)
    # Stored once, as the errors are read again for the sums.
    coded = materialize(part_codes.encode_vectors(vectors, codebooks), "vector-codes")
    summed = part_codes.with_group_error(coded, "label", "label_error")
    digest = F.lit(part_codes.fingerprint(codebooks)).alias("codebooks_sha256")
    return summed.select("vec_id", "code", "error", "label_error", digest)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted terms."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return ranked_search.search_documents(documents(spark, tables_dir), items, k=50)
