"""Jobs over the exported student document collection and its patch log.

The collection is the newest version of each ``student_docs`` row whose
body is a JSON object; patches come from ``doc_patches`` (modes ``replace``
and ``set``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from cellar.functions import json as J
from cellar.operators import documents as D
from cellar.operators.search import search_index, write_search_index
from cellar.session import read_table, scratch_dir
from cellar.sources.documents import load_json_collection, newest_versions


def collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest valid version of every document: doc_id, updated, doc."""
    return load_json_collection(read_table(spark, data_dir, "student_docs")).good


def patches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_patches")


def load_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export without a schema, quarantine invalid bodies, write the collection."""
    out = scratch_dir(spark, "load_json_documents")
    split = load_json_collection(read_table(spark, data_dir, "student_docs"))
    split.rejected.write.parquet(f"{out}/rejected")
    split.good.write.parquet(f"{out}/collection")
    return spark.read.parquet(f"{out}/collection").select("doc_id", "updated", "doc")


STUDENT = (StructType().add("no", LongType()).add("name", StringType()).add("sex", StringType()).add("age", LongType())
           .add("year", LongType()).add("dept", StructType().add("name", StringType()).add("code", LongType()))
           .add("courses", ArrayType(StructType().add("name", StringType()).add("score", LongType()).add("term", StringType()))))


def type_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every document as typed columns, with all that does not fit in ``rest``."""
    out = scratch_dir(spark, "type_documents")
    newest = newest_versions(read_table(spark, data_dir, "student_docs"), "doc_id", "updated", "body").drop("updated")
    split = D.type_documents(newest, STUDENT)
    split.rejected.write.parquet(f"{out}/rejected")
    split.good.write.parquet(f"{out}/typed")
    return spark.read.parquet(f"{out}/typed")


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the texts of all documents by word and store the index for lookups."""
    out = scratch_dir(spark, "search_index")
    write_search_index(search_index(read_table(spark, data_dir, "documents")), out)
    return spark.read.parquet(out)


def find_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students of department ``cs`` (an object ``dept`` with string name) with name and year."""
    doc = F.col("doc")
    return D.find_docs(collection(spark, data_dir),
                       F.coalesce(J.string_at(doc, "$.dept.name") == "cs", F.lit(False)),
                       {"name": J.string_at(doc, "$.name"), "year": J.integer_at(doc, "$.year")})


def match_course_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course entries with a numeric score above 80, one row per element."""
    def score(e):
        return J.number_of(J.get(e, "$.score"))
    return D.match_array(
        collection(spark, data_dir), "$.courses",
        lambda e: (J.json_type(e) == "object") & F.coalesce(score(e) > 80, F.lit(False)),
        {"course": lambda e: J.string_at(e, "$.name"), "score": score})


def replace_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-document replacements and inserts from the replace patches."""
    return D.replace_docs(collection(spark, data_dir), patches(spark, data_dir))


def set_doc_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level field updates from the set patches."""
    return D.set_fields(collection(spark, data_dir), patches(spark, data_dir))


def apply_doc_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole patch log; invalid patches are quarantined; the result is written."""
    out = scratch_dir(spark, "apply_doc_patches")
    p = patches(spark, data_dir)
    D.valid_patches(p).rejected.write.parquet(f"{out}/rejected")
    D.apply_patches(collection(spark, data_dir), p).write.parquet(f"{out}/collection")
    return spark.read.parquet(f"{out}/collection")


def aggregate_docs_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, courses and mean course score per department name."""
    return D.aggregate_by(collection(spark, data_dir), J.string_at(F.col("doc"), "$.dept.name"),
                          "$.courses", "$.score")


def sort_docs(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """The first hundred documents by integer year descending, then doc_id."""
    return D.sort_docs(collection(spark, data_dir), J.integer_at(F.col("doc"), "$.year"), limit)


def profile_doc_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field paths with their JSON types and occurrence counts."""
    newest = newest_versions(read_table(spark, data_dir, "student_docs"), "doc_id", "updated", "body")
    return D.profile_schema(newest.where(J.is_json_object_text(F.col("body"))).select(J.parse_for_types(F.col("body")).alias("doc")))


def doc_field_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that changed their JSON type from one version of a document to the next.

    Versions with an invalid body are set aside below the shared scratch folder.
    """
    split = D.valid_patches(read_table(spark, data_dir, "student_docs"))
    split.rejected.write.parquet(scratch_dir(spark, "doc_field_type_drift") + "/rejected")
    return D.type_drift(split.good)
