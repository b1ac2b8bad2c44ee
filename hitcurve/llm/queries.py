"""Queries that apply the corpus operators to the tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, sha2, trim

from hitcurve.llm import bpe, decontamination, jaccard_join, toxicity
from hitcurve.llm.licenses import scan_licenses
from hitcurve.llm.neighbours import NeighbourIndex
from hitcurve.llm.pieces import resolve_tokenizer_path
from hitcurve.llm.substring_dedup import remove_duplicate_substrings
from hitcurve.llm.tables import read_corpus_table, documents, read_embeddings
from hitcurve.llm.token_counts import count_tokens
from hitcurve.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from hitcurve.llm.words import SPACE_PATTERN

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024

# Crawl policy, as (action, host, path) rules.
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in earlier documents, and return word counts and a hash of each remaining text."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), SPACE_PATTERN, " ")
    )
    deduped = remove_duplicate_substrings(
        documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join.near_duplicate_groups(documents(spark, data_dir))


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle-set equivalence class and its number of directly similar documents."""
    return jaccard_join.count_links(documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most restrictive license and all of its license matches."""
    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id", "license", "category", "coverage", "matches"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a classifier chain on the labelled documents: abuse categories first, then the overall toxic label."""
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic")
    examples = toxicity.with_keyword_categories(
        toxicity.sample_labelled_documents(documents(spark, data_dir), labels)
    )
    return toxicity.ToxicityModel.fit(examples, [*toxicity.CATEGORY_KEYWORDS, "toxic"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxic flag, overall toxicity probability and per-category probabilities."""
    scored = train_toxicity_model(spark, data_dir).score(documents(spark, data_dir))
    category_cols = (f"p_{category}" for category in toxicity.CATEGORY_KEYWORDS)
    return scored.select(
        "doc_id", col("rejected").alias("toxic"), "p_toxic", *category_cols
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        documents(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, relax: float = 2.0
) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth vector. ``relax=1`` gives exact results."""
    vectors = read_embeddings(spark, data_dir)
    return NeighbourIndex.of(vectors).nearest(
        vectors.filter(col("vec_id") % 20 == 0), k=20, relax=relax
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and longest matching rule, and whether it is allowed or blocked."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    ).drop("url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain 80% of a benchmark item, with the number of such items and the maximum overlap."""
    docs = documents(spark, data_dir)
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(docs, leaks)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        documents(spark, data_dir),
        resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir),
    )
    digests = sha2("packed_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return tokenized.select("doc_id", "n_tokens", *digests)
