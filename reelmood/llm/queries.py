"""Corpus operators configured with production parameters, as functions of (spark, data_dir).

Each query processes a full table and reports on every row. Outputs that would be as large as the
corpus are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm.bpe import encode_and_decode
from reelmood.llm.html_extraction import extract_main_text
from reelmood.llm.jaccard import cluster_near_duplicates
from reelmood.llm.language import fit_language_model, identify_languages
from reelmood.llm.mixing import WILDCARD, MixConfig, mix_sources
from reelmood.llm.neighbours import find_nearest_neighbours
from reelmood.llm.quality import apply_quality_rules, learn_quality_rules
from reelmood.llm.sharding import assign_shards
from reelmood.llm.substrings import remove_duplicate_passages
from reelmood.llm.tables import read_corpus_table
from reelmood.llm.token_counts import count_tokens
from reelmood.llm.tokenizer_files import get_tokenizer_path
from reelmood.llm.words import split_words

ENCODING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
N_SHARDS = 24
ID_BYTES = 8
N_NEIGHBOURS = 5
QUERY_STRIDE = 50

# Sources by domain. Unlisted sources default to the web domain.
DOMAINS = {
    "wikis": ("src1", "src2"),
    "books": ("src3", "src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}
TRAINING_MIX = MixConfig(
    weights={
        ("web",): 55,
        ("news",): 18,
        ("books",): 15,
        ("wikis",): 12,
        (WILDCARD, "en"): 4,
        ("web", WILDCARD, "src0"): 4,
    },
    share=0.9,
    max_epochs=2,
)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    encoded_df = with_tokenizer_round_trip(
        read_corpus_table(spark, data_dir, "documents")
    )
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = apply_quality_rules(docs, rules)
    return quality_df.select("doc_id", *stat_cols, "base_failed", "kept", "failed_rule")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long")
    return extracted_df.select("page_id", "url", "text", n_chars.alias("n_chars"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and keeping duplicate texts adjacent."""
    text = F.coalesce("text", F.lit(""))
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (_text_byte_length() + ID_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    sharded_df = assign_shards(
        records, N_SHARDS, F.col("text_key"), F.col("size"), F.col("doc_id")
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix: one row per sampled document and epoch, with its stratum."""
    mixed_df = build_training_mix(read_corpus_table(spark, data_dir, "documents"))
    return mixed_df.select(
        "doc_id", *TRAINING_MIX.levels, "n_tokens", "epoch", "order_key"
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it is in the holdout set."""
    predictions_df = with_language_predictions(
        read_corpus_table(spark, data_dir, "documents")
    )
    return predictions_df.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score", "rejected"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a digest of the remaining words."""
    deduped_df = remove_duplicate_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduped_df.select(
        "doc_id", "n_removed", split_words("text").alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    clusters_df = cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters_df.select("doc_id", "class_id", "n_links")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the nearest neighbours of each vector whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(vectors, queries, N_NEIGHBOURS)


def with_tokenizer_round_trip(docs: DataFrame) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and the digests `ids_sha256` and `decoded_sha256`."""
    return encode_and_decode(docs, get_tokenizer_path(ENCODING_TOKENIZER)).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": F.sha2("token_bytes", 256),
            "decoded_sha256": F.sha2("decoded_text", 256),
        }
    )


def with_language_predictions(docs: DataFrame) -> DataFrame:
    """Add predictions from a language identification model fitted on the non-holdout documents."""
    return identify_languages(docs, fit_language_model(docs.filter(~_is_holdout())))


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Mix documents according to `TRAINING_MIX`, using word count as a proxy for token count."""
    domain = F.when(F.lit(False), "")
    for name, sources in DOMAINS.items():
        domain = domain.when(F.col("source").isin(*sources), name)
    n_words = F.size(split_words("text")).cast("long")
    enriched_df = docs.withColumns(
        {"domain": domain.otherwise("web"), "n_tokens": n_words}
    )
    return mix_sources(enriched_df, TRAINING_MIX)


def _is_holdout() -> Column:
    """Flag a deterministic 25% of documents as the holdout set."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _text_byte_length() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("long")
