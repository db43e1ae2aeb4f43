"""Named jobs: each applies one text operation to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextaction.llm import (
    dataset_manifest,
    exact_copies,
    hard_negatives,
    licenses,
    mixing,
    packing,
    personal_data,
    quality,
    repeated_passages,
    sharding,
    similar_texts,
    similar_vectors,
    web_archive,
)
from nextaction.llm.common import ascii_lower
from nextaction.sources.tables import table_path

SHARDS = 40


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def whole_text() -> Column:
    return F.coalesce("text", F.lit(""))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 40 shards that all hold the same mixture of sources."""
    digests = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(whole_text()) + 16).cast("long").alias("size"),
        F.crc32(whole_text().cast("binary")).alias("text_crc32"),
        "source",
    )
    return sharding.interleaved_shards(digests, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with equal texts; the largest doc_id of each group stays."""
    return exact_copies.with_owner(table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page with each payload stored once, and list the records read back."""
    return web_archive.archived(table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of sources weighted 3 : 1 : 2 takes of every document."""
    words = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.with_copies(words, carry=["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def held_out(key: str = "doc_id") -> Column:
    """True for the third of the keys that no model is fitted to."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """The quality model of a folder's labels, fitted without the held-out documents."""
    labels = table(spark, folder, "labels").where(~held_out()).select("doc_id", "quality")
    return quality.fit_quality_model(table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality from 0 to 1 and mark those a fitted model has not seen."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return quality.with_quality(documents, quality_model(spark, folder)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of every document into sequences of at most 4096."""
    return packed_texts(table(spark, folder, "documents"))


def packed_texts(documents: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(documents)
    return packing.packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80% of their five-word shingles."""
    groups = similar_texts.similar_groups(table(spark, folder, "documents"))
    return groups.withColumnRenamed("id", "doc_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of cosine 0.9 or more; the smallest vec_id of each group is kept."""
    return similar_vectors.similar_vectors(table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find e-mail and IP addresses, payment cards and phone numbers in every document."""

    def listed(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"].cast("string"), m["end"].cast("string"))))

    def number(kind: str) -> Column:
        return F.size(F.filter("exact_spans", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = personal_data.with_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[number(kind) for kind in personal_data.PATTERNS],
        F.sha2(listed("exact_spans").cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every byte of a document that lies in a 100-byte string seen earlier in the corpus."""
    left = repeated_passages.without_repeats(table(spark, folder, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, after every seventh one is given the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(table(spark, folder, "embeddings"), F.col("id") % 100 == 0, label=label)


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    found = licenses.with_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the dataset's manifest, after every third text is tampered with.

    Tampering puts a text in lower case; it shows wherever that changes the text.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    lower = dataset_manifest.row_digest([F.col(f) for f in fields[:-1]] + [ascii_lower(F.col("text"))])
    rows = table(spark, folder, "documents").select(
        "doc_id",
        "lang",
        dataset_manifest.row_digest([F.col(f) for f in fields]).alias("leaf"),
        F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, lower).alias("tampered"),
    )
    made = dataset_manifest.manifest(rows, "lang", ["doc_id"])
    proved = dataset_manifest.with_proofs(made).withColumn("root", F.lit(made.root))
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        dataset_manifest.digest(dataset_manifest.proof_text()).alias("proof_sha256"),
        dataset_manifest.folded(F.coalesce("tampered", "leaf")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
