"""Licence notices in files, found through their rarest words.

The index holds, for each licence template, its words that the fewest documents
contain, with their positions.  Every such word in a file proposes where a template
would start; the template counts as present where enough of its rare words agree
on the start and its key phrase stands, word for word, in its place.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.native import let, split_words

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence text to look for; ``key`` is the phrase in it that must be there word for word."""

    label: str
    text: str
    key: str


#: Names of licences: the whole phrase is the key.
NAMES = tuple(Template(label, phrase, phrase) for label, phrase in (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
))
#: Opening words of common notices and further names.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("mpl", "mozilla public license", "mozilla public license"),
    Template("lgpl", "lesser general public license", "lesser general public license"),
    Template("agpl", "affero general public license", "affero general public license"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_frequencies(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of the vocabulary occurs, over all documents."""
    found = F.filter(F.array_distinct(F.transform(split_words(F.col("text"), SEPARATORS), F.lower)), lambda w: w.isin(vocabulary))
    counts = docs.select(F.explode(found).alias("word")).groupBy("word").count()
    return {r["word"]: r["count"] for r in counts.collect()}


def rare_word_index(templates: tuple[Template, ...], frequency: dict[str, int], rare_words: int) -> tuple[Column, list[str]]:
    """Constant map from each index word to the templates it points to, and its words."""
    postings: dict[str, list[Column]] = {}
    for number, t in enumerate(templates):
        words, key = t.text.split(), t.key.split()
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        single = sorted({w for w in words if words.count(w) == 1}, key=lambda w: (frequency.get(w, 0), w))
        chosen = single[:rare_words] if words != key else single[:1]
        for word in chosen:
            fields = {"template": number, "offset": words.index(word), "key_at": at, "lookups": len(chosen)}
            columns = [F.lit(v).alias(k) for k, v in fields.items()]
            postings.setdefault(word, []).append(F.struct(*columns, F.array(*map(F.lit, key)).alias("key"), F.lit(t.label).alias("label")))
    return F.create_map(*(c for w, p in postings.items() for c in (F.lit(w), F.array(*p)))), list(postings)


def scan_licenses(docs: DataFrame, names: tuple[Template, ...] = NAMES, notices: tuple[Template, ...] = NOTICES, rare_words: int = 4, min_share: float = 0.5) -> DataFrame:
    """Licences named or quoted in every document.

    ``docs`` needs doc_id and text.  Returns doc_id, n_words, n_base (places of the
    ``names``), first_word and last_word (their smallest and largest first word, null
    without any), base_labels, labels (with those of the notices) and score (the largest
    share of looked-up rare words found in place).  A null text has no words.
    """
    templates = names + notices
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    index, words_looked_up = rare_word_index(templates, document_frequencies(docs, vocabulary), rare_words)
    text = F.coalesce("text", F.lit(""))
    mentions = text.rlike("(?i)" + "|".join(map(re.escape, words_looked_up)))

    def places(words: Column) -> Column:
        seen = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda x: x.w.isin(words_looked_up))
        proposed = F.flatten(F.transform(seen, lambda x: F.transform(F.element_at(index, x.w), lambda p: F.struct(
            p.template.alias("template"), (x.i - p.offset).alias("start"), p.key_at.alias("key_at"), p.lookups.alias("lookups"), p.key.alias("key"), p.label.alias("label")))))
        standing = F.filter(proposed, lambda p: F.when(p.start + p.key_at >= 0, F.slice(words, p.start + p.key_at + 1, F.size(p.key)) == p.key).otherwise(False))
        # Sorted, the votes for one start are neighbours; the last of them counts them all.
        votes = lambda all_: F.filter(F.transform(all_, lambda p, i: F.struct(
            p.template.alias("template"), p.start.alias("start"), p.label.alias("label"), p.lookups.alias("lookups"),
            F.size(F.filter(F.slice(all_, F.greatest(i - p.lookups + 2, F.lit(1)), p.lookups), lambda q: q == p)).alias("votes"),
            F.coalesce(F.get(all_, i + 1) == p, F.lit(False)).alias("more"))),
            lambda p: ~p.more & (p.votes >= min_share * p.lookups))
        return let(F.array_sort(standing), votes)

    found = F.when(mentions, let(split_words(ascii_lower(text), SEPARATORS), places))
    rows = docs.select("doc_id", F.size(split_words(text, SEPARATORS)).cast("long").alias("n_words"), found.alias("found"))
    named = F.filter(F.coalesce("found", F.array()), lambda p: p.template < len(names))
    label = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda p: p.label))), ",")
    starts = F.transform(named, lambda p: p.start.cast("long"))
    return rows.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), label(named).alias("base_labels"),
        F.coalesce(label(F.col("found")), F.lit("")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda p: p.votes / p.lookups)), F.lit(0.0)).alias("score"),
    )
