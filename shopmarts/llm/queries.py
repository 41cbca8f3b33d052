"""Jobs over the text tables, each ``(spark, folder of tables)`` to one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm import chat, lexical, metric_tree, mixing, near_dedup, packing, passages, phrases, quality, token_counts, token_files, url_filter, warc
from shopmarts.llm.storage import stored
from shopmarts.llm.tokens import tokenizer_path

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 1024 tokens along a space-filling curve: one row per piece, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the current quality policy."""
    judged = quality.ledger(_table(spark, folder, "documents").select("doc_id", "text"))
    q = F.col("quality")
    columns = [q[m].alias(m) for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    failed = q["failed"].alias("failed")
    return judged.select("doc_id", *columns, failed).select(
        "*", quality.rejected_by("base").alias("base_failed"), (~quality.rejected_by("v1")).alias("kept")
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    mixed = mixing.mix(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", *(F.col("mix")[c].alias(c) for c in ("size", "source_size", "target", "taken")))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as token files and read back: place, length and checksum of each document's ids."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    back = token_files.read_token_files(files)
    return back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict for each page's url."""
    judged = url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "judged.*")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as web archives and read back: size and digest of each payload, and which page a revisit refers to."""
    archives = warc.write_archives(_table(spark, folder, "pages"))
    page = lambda column: F.expr(f"try_cast(regexp_extract({column}, '^<urn:page:(-?[0-9]+)>$', 1) as long)")
    return warc.read_archives(spark, archives).select(
        page("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Conversations rendered for training and read back: digests of all turns and of the text under the loss mask."""
    chats = chat.format_chats(conversations)
    turns = chat.read_turns(F.col("text"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = chat.read_loss(F.col("text"), F.col("loss"))
    return chats.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest integer inner product."""
    vectors = stored(metric_tree.quantised(_table(spark, folder, "embeddings")), "vectors")
    trees = stored(metric_tree.build_trees(vectors), "trees")
    return metric_tree.search_trees(trees, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies: texts whose 5-word shingles overlap by 85% or more."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), percent=85).drop("row_key", "group_key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document, or the same one, holds already."""
    return passages.repeated_passages(_table(spark, folder, "documents")).drop("row_key")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counted = token_counts.with_token_counts(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path("byte_bpe_50k.json"), limit=1024)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find benchmark text in the corpus."""
    return lexical.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases whose words occur together most, beyond what their parts explain."""
    return phrases.collocations(_table(spark, folder, "documents"), top=2000)
