"""Parsers that turn raw text records into typed tables.

Each function takes a DataFrame of raw records (a text line, a whole file or one XML element per
row) and returns typed columns. Malformed records drop out instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import (
    collapse_whitespace,
    decode_entities,
    is_decimal,
    split_all,
    split_fields,
    to_double,
)


# One decimal field: optional surrounding spaces, optional sign, digits, optional fraction.
NUMBER = r" *[+-]?[0-9]+(?:\.[0-9]+)? *"


def link_pairs(lines: DataFrame, keep: Sequence[str] = ("line_no",)) -> DataFrame:
    """Tab-separated page links: the columns ``keep``, then ``src_title, dst_title``.

    Comment lines (leading ``#``) drop; trailing empty fields are removed before splitting, and
    only lines with exactly two fields are links. Titles are kept exactly as written.
    """
    fields = split_fields("line", "\t")
    return (lines.where(~F.col("line").startswith("#"))
            .select(*keep, fields.alias("f"))
            .where(F.size("f") == 2)
            .select(*keep, F.col("f")[0].alias("src_title"), F.col("f")[1].alias("dst_title")))


def rating_triples(lines: DataFrame) -> DataFrame:
    """``user,book,rating`` lines: ``line_no, user, book, rating double``.

    Trailing empty fields are removed; lines need exactly three fields and a decimal rating
    (surrounding spaces allowed). A header line or a rating like ``7/10`` drops.
    """
    fields = split_fields("line", ",")
    return (lines.select("line_no", fields.alias("f"))
            .where((F.size("f") == 3) & is_decimal(F.col("f")[2]))
            .select("line_no", F.col("f")[0].alias("user"), F.col("f")[1].alias("book"),
                    to_double(F.col("f")[2]).alias("rating")))


def cover_points(lines: DataFrame, n_fields: int = 55, label_offset: float = -1.0) -> DataFrame:
    """Numeric forest-cover lines: ``line_no, label, features``.

    A line is valid with exactly ``n_fields`` decimal fields; the label is the last field plus
    ``label_offset`` (so classes 1..7 become 0..6) and the features are the others, in order.
    """
    # One regular expression checks the field count and every field at once, inside generated code.
    valid = F.col("line").rlike(f"^{NUMBER}(,{NUMBER}){{{n_fields - 1}}}\\z")
    fields = split_all("line", ",")
    return (lines.where(valid)
            .select("line_no", fields.alias("f"))
            .select("line_no",
                    (to_double(F.element_at("f", -1)) + F.lit(label_offset)).alias("label"),
                    F.slice("f", 1, n_fields - 1).try_cast("array<double>").alias("features")))


def conn_points(lines: DataFrame, n_fields: int = 42, drop_from: int = 2, drop_count: int = 3) -> DataFrame:
    """Network connection records: ``line_no, label string, features array<double>``.

    Fields ``drop_from .. drop_from + drop_count - 1`` (1-based; protocol, service and flag)
    are removed, the last field is the label kept exactly, and the rest must be decimals.
    """
    n_numeric_after = n_fields - drop_from - drop_count
    leading = ",".join([NUMBER] * (drop_from - 1))
    pattern = (f"^{leading}" + ",[^,]*" * drop_count + f"(,{NUMBER}){{{n_numeric_after}}},[^,]*\\z")
    fields = split_all("line", ",")
    kept = F.concat(F.slice("f", 1, drop_from - 1), F.slice("f", drop_from + drop_count, n_numeric_after))
    return (lines.where(F.col("line").rlike(pattern))
            .select("line_no", fields.alias("f"))
            .select("line_no", F.element_at("f", -1).alias("label"), kept.try_cast("array<double>").alias("features")))


def last_field(line: str = "line", sep: str = ",") -> F.Column:
    """Text after the last separator, or the whole line when it has none."""
    return F.substring_index(F.col(line), sep, -1)


def mail_corpus(files: DataFrame, classes: Mapping[str, float] | None = None) -> DataFrame:
    """Whole mail files labelled by folder: ``path, text, label``.

    Each class folder is read on its own and the results are unioned, so a file's label comes
    only from where it lies. Files in other folders are left out; zero-byte files stay.
    """
    classes = classes or {"mail/ham/": 0.0, "mail/spam/": 1.0}
    parts = [
        files.where(F.col("path").startswith(prefix))
        .select("path", F.col("content").alias("text"), F.lit(float(label)).alias("label"))
        for prefix, label in classes.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _tag_text(story: F.Column, tag: str) -> F.Column:
    return F.regexp_extract(story, f"(?s)<{tag}>(.*?)</{tag}>", 1)


def news_stories(files: DataFrame, suffix: str = ".sgm") -> DataFrame:
    """SGML news files split into stories: ``path, pos, newid, title, body, topics``.

    Only files whose name ends in ``suffix`` (case-sensitive) are read. ``pos`` is the story's
    position in its file. Bodies have entities decoded and whitespace runs collapsed (no trim);
    topics are the ``<D>`` items inside ``<TOPICS>`` only. Regular expressions are used instead of
    an XML parser because SGML need not be well-formed XML.
    """
    stories = (files.where(F.col("path").endswith(suffix))
               .select("path", F.posexplode(
                   F.regexp_extract_all("content", F.lit(r"(?s)<REUTERS\b[^>]*>.*?</REUTERS>"), 0)
               ).alias("pos", "story")))
    topics_block = F.regexp_extract("story", r"(?s)<TOPICS>(.*?)</TOPICS>", 1)
    return stories.select(
        "path",
        F.col("pos").cast("int").alias("pos"),
        F.regexp_extract("story", r'<REUTERS\b[^>]*\bNEWID="([0-9]+)"', 1).try_cast("bigint").alias("newid"),
        decode_entities(_tag_text(F.col("story"), "TITLE")).alias("title"),
        collapse_whitespace(decode_entities(_tag_text(F.col("story"), "BODY"))).alias("body"),
        F.transform(F.regexp_extract_all(topics_block, F.lit(r"(?s)<D>(.*?)</D>"), 1),
                    decode_entities).alias("topics"),
    )


WIKI_PAGE_SCHEMA = (
    "title string, ns int, id bigint, redirect struct<_title: string>, "
    "revision struct<id: bigint, text struct<_VALUE: string>>"
)


def wiki_pages(dump: DataFrame) -> DataFrame:
    """``<page>`` records of a wiki XML dump: ``byte_pos, page_id, title, ns, redirect, text``.

    Parsed once per record with ``from_xml``; text keeps its markup and surrounding spaces and
    is empty for a self-closing text element.
    """
    page = F.from_xml("xml", WIKI_PAGE_SCHEMA, {"ignoreSurroundingSpaces": "false"})
    return (dump.select("byte_pos", page.alias("p"))
            .select("byte_pos",
                    F.col("p.id").alias("page_id"),
                    F.col("p.title").alias("title"),
                    F.col("p.ns").alias("ns"),
                    F.col("p.redirect._title").alias("redirect"),
                    F.coalesce(F.col("p.revision.text._VALUE"), F.lit("")).alias("text")))


def citation_topics(records: DataFrame, flag: str = "Y") -> DataFrame:
    """Major-topic descriptor names of citation records: ``byte_pos, pmid, topics``.

    Texts of ``DescriptorName`` elements at any depth whose ``MajorTopicYN`` is ``flag``, in
    document order, XML-unescaped. Records without such a descriptor drop, and so do records that
    do not end with the element they begin with. Regular expressions read each record without
    building a tree, and no broken record can end the job.
    """
    xml = F.regexp_replace("xml", r"(?s)<!--.*?-->", "")
    whole = F.col("xml").rlike(r"(?s)^\s*(?:<\?xml[^>]*>\s*)?<([\w:.-]+)[\s>].*</\1\s*>\s*\z")
    names = F.regexp_extract_all(
        "xml", F.lit(rf"<DescriptorName\b[^>]*\bMajorTopicYN=[\"']{flag}[\"'][^>]*>([^<]+)</DescriptorName>"), 1)
    return (records.select("byte_pos", xml.alias("xml")).where(whole)
            .select("byte_pos", F.regexp_extract("xml", r"<PMID\b[^>]*>\s*([0-9]+)\s*</PMID>", 1).try_cast("bigint").alias("pmid"),
                    F.transform(names, decode_entities).alias("topics"))
            .where(F.size("topics") > 0))
