"""Latent semantic analysis: truncated SVD of a TF-IDF matrix and queries in concept space.

The document-term matrix is distributed (one sparse row per document, keyed by its real id);
``IndexedRowMatrix.computeSVD`` keeps U distributed and returns V (vocabulary × k, bounded by
the vocabulary cap) and the singular values to the driver. Each concept's sign is fixed so its
largest-magnitude term weight is positive, with U's column flipped alike.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.mllib.linalg import Vectors
from pyspark.mllib.linalg.distributed import IndexedRow, IndexedRowMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import double_array_literal, dot, l2_normalize
from tessera.operators.relational import right_size, top_k, top_n_per_group

# Matrix nonzeros per partition for the SVD passes (each Lanczos step touches every nonzero).
NONZEROS_PER_PARTITION = 4_000_000


def _tie(value: F.Column) -> F.Column:
    """Order by a value rounded to 12 decimals, so values equal up to rounding noise tie."""
    return F.round(value, 12)


class LsaModel:
    """U (distributed, ``<id_col>, u``), singular values ``s`` and V (``term_id`` rows) of a matrix."""

    def __init__(self, spark: SparkSession, vectors: DataFrame, vocab: DataFrame, idf: DataFrame,
                 id_col: str, k: int = 30):
        self.spark = spark
        self.id_col = id_col
        self.vocab = vocab.select("term_id", "term").persist()
        self.idf = idf.select("term_id", "term", "idf").persist()
        size = int(vectors.select(F.max("size")).first()[0] or 0)
        rows = vectors.select(id_col, "term_ids", "weights").rdd.map(
            lambda r: IndexedRow(int(r[0]), Vectors.sparse(size, list(r[1]), list(r[2]))))
        # Convert the sparse rows once and keep them cached in the JVM: the SVD makes one
        # distributed pass per Lanczos step and must not redo the conversion each time.
        nnz = int(vectors.select(F.sum(F.size("term_ids"))).first()[0] or 0)
        cached = right_size(rows.map(lambda r: (r.index, r.vector)).toDF(["index", "vector"]),
                            nnz, NONZEROS_PER_PARTITION).persist()
        cached.count()
        matrix = IndexedRowMatrix(cached, numCols=size)
        svd = matrix.computeSVD(min(k, size), computeU=True)
        s = np.asarray(svd.s.toArray(), dtype=float)
        v = svd.V.toArray().reshape(size, -1) if size else np.zeros((0, 0))
        v = v[:, : len(s)]
        signs = np.ones(len(s))
        for c in range(len(s)):
            col = v[:, c]
            if col.size and col[int(np.argmax(np.abs(col)))] < 0:
                signs[c] = -1.0
        self.s = s
        self.v = v * signs
        sign_list = [float(x) for x in signs]
        u_rows = svd.U.rows.map(lambda r: (int(r.index), [float(a) * b for a, b in zip(r.vector.toArray(), sign_list)]))
        self.u = spark.createDataFrame(u_rows, f"{id_col} bigint, u array<double>").persist()

    @property
    def k(self) -> int:
        return len(self.s)

    def v_frame(self) -> DataFrame:
        """V rows as ``term_id, v`` (bounded by the vocabulary cap)."""
        rows = [(int(i), [float(x) for x in self.v[i]]) for i in range(self.v.shape[0])]
        return self.spark.createDataFrame(rows, "term_id int, v array<double>")

    def concept_top_terms(self, n: int = 10) -> DataFrame:
        long = (self.v_frame().select("term_id", F.posexplode("v").alias("concept", "weight"))
                .join(self.vocab, "term_id"))
        ranked = top_n_per_group(long, ["concept"], [_tie(F.col("weight")).desc(), F.col("term").asc()], n)
        svals = self.spark.createDataFrame([(i, float(x)) for i, x in enumerate(self.s)],
                                           "concept int, singular_value double")
        return (ranked.withColumn("concept", F.col("concept").cast("int")).join(svals, "concept")
                .select("concept", "rank", "term", "weight", "singular_value"))

    def concept_top_documents(self, n: int = 30) -> DataFrame:
        long = self.u.select(self.id_col, F.posexplode("u").alias("concept", "weight"))
        ranked = top_n_per_group(long, ["concept"], [_tie(F.col("weight")).desc(), F.col(self.id_col).asc()], n)
        return ranked.select(F.col("concept").cast("int"), "rank", self.id_col, "weight")

    def _scaled_u(self) -> F.Column:
        s = double_array_literal(self.s)
        return F.zip_with("u", s, lambda a, b: a * b)

    def related_terms(self, term: str | None = None, n: int = 10) -> DataFrame:
        vs = self.v * self.s
        norms = np.linalg.norm(vs, axis=1, keepdims=True)
        unit = np.divide(vs, norms, out=np.zeros_like(vs), where=norms > 0)
        terms = {r["term"]: r["term_id"] for r in self.vocab.collect()} if term is not None else None
        tid = 0 if term is None else terms[term]
        q = unit[tid]
        rows = [(int(i), [float(x) for x in unit[i]]) for i in range(unit.shape[0])]
        frame = self.spark.createDataFrame(rows, "term_id int, vec array<double>").join(self.vocab, "term_id")
        scored = frame.select("term", dot("vec", double_array_literal(q)).alias("score"))
        return top_k(scored, [_tie(F.col("score")).desc(), F.col("term").asc()], n, "rank").select("rank", "term", "score")

    def related_documents(self, doc_id: int | None = None, n: int = 10) -> DataFrame:
        unit = self.u.select(self.id_col, l2_normalize(self._scaled_u()).alias("vec"))
        if doc_id is None:
            nonzero = unit.where(F.exists("vec", lambda x: x != 0))
            doc_id = nonzero.agg(F.min(self.id_col)).first()[0]
        q = unit.where(F.col(self.id_col) == doc_id).first()["vec"]
        scored = unit.select(self.id_col, dot("vec", double_array_literal(q)).alias("score"))
        return top_k(scored, [_tie(F.col("score")).desc(), F.col(self.id_col).asc()], n, "rank").select(
            "rank", self.id_col, "score")

    def _score_against(self, z: Sequence[float], n: int) -> DataFrame:
        scored = self.u.select(self.id_col, dot(self._scaled_u(), double_array_literal(z)).alias("score"))
        return top_k(scored, [_tie(F.col("score")).desc(), F.col(self.id_col).asc()], n, "rank").select(
            "rank", self.id_col, "score")

    def documents_for_term(self, term: str | None = None, n: int = 10) -> DataFrame:
        tid = 0 if term is None else self.vocab.where(F.col("term") == term).first()["term_id"]
        return self._score_against(self.v[int(tid)], n)

    def documents_for_query(self, terms: Sequence[str] | None = None, n: int = 10) -> DataFrame:
        idf = self.idf
        chosen = (idf.where(F.col("term_id").isin(0, 1, 2)) if terms is None
                  else idf.where(F.col("term").isin(list(set(terms)))))
        z = np.zeros(self.k)
        for r in chosen.collect():
            z += float(r["idf"]) * self.v[int(r["term_id"])]
        return self._score_against(z, n)
