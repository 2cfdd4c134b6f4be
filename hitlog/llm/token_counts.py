"""Token totals by source, language and tokenizer version, kept up to date by
signed changes.

A batch of changes is counted, summed per group and committed as one small
folder of signed totals; the totals are the sum of all commits.  A revised
document is a delete of the old row and an insert of the new one.  Committing a
batch again changes nothing, also after a stop halfway: each attempt has a folder of its
own, which counts once Spark has marked it complete.

Beside the totals lie the signed counts of each document, under a digest of its
fields.  From them ``update`` finds what changed in a table of documents, and what a
deleted text had counted, without the old texts.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.jobs.core import store_for
from hitlog.llm.tables import in_small_batches, read_documents, stored
from hitlog.sinks.catalog import version_name, write_folders

GROUP = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"
COUNTS_SCHEMA = "document string, " + TOTALS_SCHEMA

#: Commits that ``update`` lets gather before it sums them up in one folder.
COMMITS_APART = 20

#: Names a tiktoken vocabulary file on storage that every executor sees.
VOCABULARY_KEY = "spark.hitlog.tokenizer.vocabulary"


def word_tokens(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def piece_tokens(text: Column) -> Column:
    """Runs of letters, of digits, and single other signs: what byte-pair
    tokenizers split further."""
    return F.regexp_count(text, F.lit(r"\p{L}+|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def vocabulary_tokens(vocabulary: bytes):
    """Tokens of a byte-pair vocabulary given in tiktoken's format."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        import base64

        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines() if vocabulary else ())}
        pattern = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        encoding = tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        return texts.map(lambda t: len(encoding.encode_ordinary(t)))

    return count


BUILT_IN = {"words-1": word_tokens, "pieces-1": piece_tokens}


def keyed(documents: DataFrame) -> DataFrame:
    """``source``, ``lang``, ``text`` and ``sign`` of documents, with a digest of all
    their fields as ``document``."""
    fields = F.struct("doc_id", "source", "lang", F.md5(F.col("text").cast("binary")).alias("text"))
    key = F.md5(F.to_json(fields, {"ignoreNullFields": "true"}).cast("binary"))
    return documents.select(key.alias("document"), "source", "lang", "text", "sign")


def summed(rows: DataFrame, *keys: str) -> DataFrame:
    """Sums of signed counts; groups with nothing left are gone."""
    sums = rows.groupBy(*keys).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 OR tokens <> 0")


class TokenTotals:
    """The totals below ``path``, a folder on shared storage.  One writer at a time."""

    def __init__(self, spark: SparkSession, path: str, tokenizers: Mapping[str, object] = BUILT_IN):
        self.spark, self.path, self.tokenizers = spark, path.rstrip("/"), dict(tokenizers)

    def _complete(self, kind: str) -> dict[int, str]:
        """The first complete attempt of each ``batch``, or of each sum of all
        batches ``upto`` a number."""
        complete = [f for f, done in write_folders(self.spark, f"{self.path}/{kind}=*/attempt=*").items() if done]
        names = ["/".join(folder.split("/")[-2:]) for folder in reversed(complete)]
        return {int(name.partition("/")[0].partition("=")[2]): name for name in names}

    def _current(self) -> list[str]:
        """Folders that add up to the present state."""
        sums, batches = self._complete("upto"), self._complete("batch")
        if not sums:
            return list(batches.values())
        return [sums[max(sums)], *(name for number, name in batches.items() if number > max(sums))]

    def _write(self, name: str, counts: DataFrame) -> None:
        """Store signed counts of documents, then their totals, which make them valid."""
        folder = f"{name}/attempt={version_name()}"
        counts.write.parquet(f"{self.path}/documents/{folder}")
        written = self.spark.read.schema(COUNTS_SCHEMA).parquet(f"{self.path}/documents/{folder}")
        summed(written, *GROUP).write.parquet(f"{self.path}/{folder}")

    def _count(self, changes: DataFrame) -> DataFrame:
        """Signed counts of ``keyed`` rows under each tokenizer."""
        text = F.coalesce("text", F.lit(""))
        counts = F.array(*(F.struct(F.lit(name).alias("tokenizer"), count(text).cast("long").alias("n")) for name, count in self.tokenizers.items()))
        rows = in_small_batches(changes).where("sign IN (1, -1)").select("document", "source", "lang", F.col("sign").cast("long").alias("documents"), F.inline(counts))
        return rows.select("document", *GROUP, "documents", (F.col("documents") * F.col("n")).alias("tokens"))

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Apply a batch of documents once; False if it was applied before.

        ``sign`` is 1 for an inserted row and -1 for a deleted one; rows without a
        sign change nothing.  A null text has no tokens but counts as a document.
        """
        if batch in self._complete("batch"):
            return False
        if batch <= max(self._complete("upto"), default=batch - 1):
            raise ValueError(f"batch {batch} comes before batches that were summed up already")
        self._write(f"batch={batch}", self._count(keyed(changes)))
        return True

    def update(self, documents: DataFrame) -> bool:
        """Commit the difference between ``documents``, the whole table as it is now,
        and what was counted so far; False if there is none.

        Only new and revised texts are counted, and under a new tokenizer all.
        """
        batches = self._complete("batch")
        batch = max(batches, default=0) + 1
        rows = keyed(documents.withColumn("sign", F.lit(1)))
        if not batches:
            self._write(f"batch={batch}", self._count(rows))
            return True
        names = F.explode(F.array(*map(F.lit, self.tokenizers))).alias("tokenizer")
        present = rows.groupBy("document").agg(F.count("*").alias("copies")).select("document", "copies", names)
        more = F.coalesce("copies", F.lit(0)) - F.coalesce("documents", F.lit(0))
        # Copies of a document count alike, so known ones need no text.
        each = F.expr("tokens div documents").alias("each")
        changed = present.join(self.counts(), ["document", "tokenizer"], "full").select("document", *GROUP, more.alias("more"), each)
        changed = stored(changed.where("more <> 0"), "token-changes")
        if changed.isEmpty():
            return False
        known = changed.where("each IS NOT NULL").select("document", *GROUP, F.col("more").alias("documents"), F.expr("more * each AS tokens"))
        new = changed.where("each IS NULL").select("document", "tokenizer")
        added = self._count(rows.join(new.select("document").distinct(), "document", "left_semi"))
        self._write(f"batch={batch}", known.unionByName(added.join(new, ["document", "tokenizer"], "left_semi")))
        if len(self._current()) > COMMITS_APART:
            self.sum_up()
        return True

    def sum_up(self) -> None:
        """Add up all commits in one folder, so that readers need no older ones."""
        if batches := self._complete("batch"):
            self._write(f"upto={max(batches)}", self.counts())

    def counts(self) -> DataFrame:
        """Present counts of each document: ``document``, its group, ``documents``
        (copies) and ``tokens``."""
        folders = [f"{self.path}/documents/{name}" for name in self._current()]
        return summed(self.spark.read.schema(COUNTS_SCHEMA).parquet(*folders), "document", *GROUP)

    def read(self) -> DataFrame:
        """Current totals per group; groups with nothing left are gone."""
        if not (folders := self._current()):
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return summed(self.spark.read.schema(TOTALS_SCHEMA).parquet(*(f"{self.path}/{name}" for name in folders)), *GROUP)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents.  They are kept beside the folder's other tables,
    so a later call counts only what changed since."""
    tokenizers = dict(BUILT_IN)
    if path := spark.conf.get(VOCABULARY_KEY, None):
        tokenizers[path.rpartition("/")[2]] = vocabulary_tokens(bytes(spark.read.format("binaryFile").load(path).first().content))
    totals = TokenTotals(spark, f"{store_for(spark, data_dir, 'documents').root}/_token_totals", tokenizers)
    totals.update(read_documents(spark, data_dir))
    return totals.read()
