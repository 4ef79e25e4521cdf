"""Main text of web pages, with each host's template deduced from its pages.

A page is read as a run of tokens: its tags and its text blocks.  Tokens that
occur equally often on each page of a host (the same occurrence vector) form
an equivalence class.  A class that has markup and spans enough different
pages is part of the host's template, and so are its texts; classes of fewer
pages nest inside those of more.  What remains are the slots, and those of the
article outside menus, adverts, comments and the like make up the main text.

Defined results: a null page counts as empty and gives an empty text; unclosed
tags end where their parent ends, and a page cut off in a tag loses that tag;
pages of one title count once when a template is deduced, so copies of an
article are not mistaken for a template; repeated rows are treated alike.
"""

from __future__ import annotations

import html
import posixpath
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

MIN_PAGES = 5
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|math|select|object|video|audio|canvas)\b[^>]*>(.*?)(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)"
    r"|([^<]+|<)", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
BLANK = re.compile(r"\s+")
BLOCKS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody "
                   "td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in class, id or role, that mark page furniture.
FURNITURE = frozenset("nav aside footer form button dialog head".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice notices popup promo promoted recommended related replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())


def is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if tag in ("body", "html", "main", "article") or not attributes.strip(" /"):
        return False
    words = {w for value in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", value.lower())}
    return not words.isdisjoint(FURNITURE_NAMES)


def read_page(page: str) -> tuple[str, Counter, list[str]]:
    """The title, the number of each tag (with its attributes' names and
    classes) and the text blocks of the article, or of the whole page where
    no article is marked."""
    title, markup = "", Counter()
    article_blocks, other_blocks, text = [], [], []
    skipped, depth, article = "", 0, 0

    def end_block() -> None:
        if text:
            block = BLANK.sub(" ", "".join(text)).strip()
            if block:
                (article_blocks if article else other_blocks).append(block)
            text.clear()

    for found in TOKEN.finditer(page):
        raw, inner, closing, tag, attributes, words = found.groups()
        if words is not None:
            if not skipped:
                text.append(html.unescape(words))
            continue
        if raw and raw.lower() == "title" and not title:
            title = inner
        if not tag:
            continue
        tag = tag.lower()
        markup[closing + tag + re.sub(r"\d+", "", " ".join(NAMES.findall(attributes)))] += 1
        if skipped:
            if skipped == "p" and tag in BLOCKS:  # a paragraph ends at the next block
                skipped = ""
                if closing and tag == "p":
                    continue
            elif tag == skipped and not attributes.endswith("/"):
                depth += -1 if closing else 1
                if not depth:
                    skipped = ""
                continue
            else:
                if not (closing and tag in ("article", "main", "body")):
                    continue
                skipped = ""
        if not closing and tag not in VOID and is_furniture(tag, attributes, article > 0):
            end_block()
            skipped, depth = tag, 1
        elif tag in BLOCKS:
            end_block()
            if tag in ("article", "main"):
                article = max(0, article + (-1 if closing else 1))
        elif tag == "br":
            text.append(" ")
    end_block()
    return title, markup, article_blocks or other_blocks


def _host(url: str) -> object:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))


def template_texts(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host, texts``: hashes of the article blocks in a host's template."""
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"]):
                title, markup, blocks = read_page(page or "")
                own = crc32(title.encode())
                rows += [(host, own, crc32(name.encode()), n, False) for name, n in markup.items()]
                rows += [(host, own, crc32(block.encode()), n, True) for block, n in Counter(blocks).items()]
            yield pd.DataFrame(rows, columns=["host", "title", "token", "n", "is_text"])

    found = pages.select(_host("url").alias("host"), "html").mapInPandas(
        tokens, "host string, title bigint, token bigint, n bigint, is_text boolean")
    by_title = found.groupBy("host", "title", "token", "is_text").agg(F.max("n").alias("n"))
    vectors = by_title.groupBy("host", "token", "is_text").agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("title", "n")).alias("vector")).filter(
        F.col("pages") >= min_pages)
    classes = vectors.groupBy("host", "pages", "vector").agg(
        F.bool_or(~F.col("is_text")).alias("has_markup"),
        F.collect_set(F.when(F.col("is_text"), F.col("token"))).alias("texts"))
    return (classes.filter(F.col("has_markup") & (F.size("texts") > 0))
            .groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("texts")))


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages``."""
    pages = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    templates = stored(template_texts(pages, min_pages), "templates")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for page, template in zip(batch.pop("html"), batch.pop("texts")):
                blocks = read_page(page or "")[2]
                if template is not None:
                    known = set(template)
                    blocks = [b for b in blocks if crc32(b.encode()) not in known]
                texts.append("\n".join(blocks))
            yield batch.assign(text=texts)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema.fields[:2])
    return (pages.withColumn("host", _host("url")).join(templates, "host", "left").drop("host")
            .mapInPandas(extract, f"{fields}, text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(posixpath.join(data_dir, "pages.parquet"))
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
