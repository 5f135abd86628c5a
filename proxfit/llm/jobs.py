"""The corpus operators applied to the tables of a folder: one function of ``(spark, folder)`` per job."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxfit.llm import (
    alignment,
    automaton,
    language,
    lines,
    nearcopies,
    neighbours,
    packing,
    passages,
    tokenfile,
    urls,
    vectorgraph,
    wordpieces,
)
from proxfit.llm.frames import shared_dir


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, as a digest of each kept text."""
    done = lines.drop_common_lines(table(spark, folder, "documents"), min_docs=10, min_chars=1)
    return done.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


# What common_lines returns, as DuckDB SQL over the documents table.
COMMON_LINES_SQL = r"""
WITH split AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM split
), common AS (
  SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE common.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common ON keyed.key = common.key
GROUP BY doc_id
"""


def token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents in packed blocks, and report what the file holds of each."""
    path = f"{shared_dir(spark)}/tokens/{uuid.uuid4().hex}"
    tokenfile.write_tokens(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), path)
    return tokenfile.read_tokens(spark, path)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document from the BPE automaton, and the text decoded from them, as digests."""
    done = automaton.encode_and_decode(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return done.select("row.doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them, as digests."""
    done = wordpieces.encode_and_decode(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))
    return done.select("row.doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common their links are in the corpus."""
    done = alignment.align_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return done.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens: one row per piece."""
    done = packing.pack_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), length=2048)
    return done.select("row.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                       "sequence_id", "offset")


URL_RULES = [
    urls.Rule("allow", "com/"),
    urls.Rule("block", "example.com/en/"),
    urls.Rule("allow", "www.example.com/en/"),
    urls.Rule("block", "net/es/"),
    urls.Rule("block", "net/fr/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the URL rules, else by its host's reputation.

    A page counts as good when the label of its id says so: quality 1 and not toxic.
    """
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.min((F.col("quality") == 1).cast("int") * (F.col("toxic") == 0).cast("int")).alias("good"))
    pages = table(spark, folder, "pages").select("page_id", "url")
    pages = pages.join(labels, pages["page_id"] == labels["doc_id"], "left").drop("doc_id")
    return urls.judge_urls(pages, URL_RULES).select("row.page_id", "host", "path", "rule", "verdict", "share")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to each embedding whose id is divisible by 100."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted by a network trained on four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    net = language.fit_languages(docs.where(~language.held_out(F.col("doc_id"))))
    done = language.identify_languages(docs.select("doc_id", "text"), net)
    return done.select("row.doc_id", language.held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one that stays."""
    return nearcopies.near_copies(table(spark, folder, "documents"), similarity=0.8)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document has too, with its place in the text."""
    return passages.repeated_passages(table(spark, folder, "documents"), min_words=50)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with the number of its near duplicates and the one of its group that stays."""
    return vectorgraph.near_vectors(table(spark, folder, "embeddings"), similarity=0.9)
