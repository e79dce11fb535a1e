"""Toxicity lexicons: static word lists, and a lexicon learnt from labelled texts in any language."""

from __future__ import annotations

import re
import string
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    desc,
    explode,
    posexplode,
    row_number,
    struct,
    transform,
    when,
)

from zonecast.llm import shrinkage
from zonecast.llm.frames import LookupTable
from zonecast.llm.words import TokenizedTexts
from zonecast.llm.workers import map_texts
from zonecast.session import checkpointed

# Common English insults and obscenities, used as a seed lexicon before any training.
INSULTS = (
    "asshole bastard bitch bullshit cretin degenerate dickhead dimwit disgusting dumb dumbass filth fool freak "
    "fuck fucker fucking idiot idiotic idiots imbecile jackass jerk loser losers lowlife moron moronic morons "
    "parasite pathetic prick scum scumbag shit shitty slut stupid ugly useless vermin whore worthless"
).split()
# Second-person pronouns and possessives in English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur tu toi ton ta tes vous votre vos du dich dir dein deine euch euer "
    "tú tus usted ustedes vosotros"
).split()
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")

STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARK = "*"
# For a term to be a candidate, its toxic rate's Wilson lower bound must be at least this far from the base rate to 1.
MIN_LIFT, LIFT_CONFIDENCE = 0.35, 0.95
# Each toxic text votes only for its top-ranked words and stems, which excludes its rare but harmless words.
VOTES_PER_TEXT = 3

_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[013457@$!*]+\pL|^[5$]\pL{3}|^(\pL[._*-]){3}",
        *(f"(?i:{letter}{{3}})" for letter in string.ascii_lowercase),
    ]
)


def _deobfuscate(word: str) -> str:
    letters = re.sub(r"[._*-]", "", word.lower().rstrip(string.punctuation)).translate(
        LEETSPEAK_MAP
    )
    return re.sub(r"(.)\1{2,}", r"\1", letters)


def deobfuscate_words(tokens: TokenizedTexts) -> tuple[TokenizedTexts, np.ndarray]:
    """Decode spellings like ``st0p``, ``s.t.o.p`` or ``stooop``; return normalised words and an obfuscation mask."""
    is_obfuscated = tokens.matching(_OBFUSCATION_PATTERN)
    decoded = pa.array(
        map(_deobfuscate, tokens.vocabulary.filter(is_obfuscated).to_pylist()),
        tokens.vocabulary.type,
    )
    return (
        tokens.respelled(
            pc.replace_with_mask(tokens.vocabulary, is_obfuscated, decoded)
        ).normalised(),
        is_obfuscated,
    )


def is_in_terms(words: pa.Array, terms: Collection[str]) -> np.ndarray:
    """Return a boolean mask of the words that appear in the NFKD-normalised ``terms``."""
    normalised = pc.utf8_normalize(pa.array(terms, words.type), "NFKD")
    return pc.is_in(words, value_set=normalised).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Lexicon:
    """A lexicon of exact-match ``words`` and prefix-match ``stems``."""

    words: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()

    @classmethod
    def of(cls, terms: Collection[str]) -> Lexicon:
        stems = (
            term.removesuffix(STEM_MARK) for term in terms if term.endswith(STEM_MARK)
        )
        return cls(
            tuple(sorted(term for term in terms if not term.endswith(STEM_MARK))),
            tuple(sorted(stems)),
        )

    def has_stem(self, vocabulary: pa.Array) -> np.ndarray:
        mask = np.zeros(len(vocabulary), bool)
        for length in set(map(len, self.stems)):
            mask |= is_in_terms(
                pc.utf8_slice_codeunits(vocabulary, 0, length), self.stems
            )
        return mask


def _extract_terms(texts: pa.Array) -> list[pa.Array]:
    """Return the distinct words and stems of each text, with stems suffixed by ``STEM_MARK``."""
    tokens, _ = deobfuscate_words(TokenizedTexts.of(texts))
    terms_per_text = []
    for index in range(len(texts)):
        words = set(tokens.of_text(index))
        stems = {
            word[:length] + STEM_MARK
            for length in STEM_LENGTHS
            for word in words
            if len(word) >= length
        }
        terms_per_text.append([*words, *stems])
    return [pa.array(terms_per_text, pa.list_(pa.string()))]


def fit_lexicons(
    examples: DataFrame, num_folds: int, base_rate: float
) -> list[Lexicon]:
    """Fit one lexicon per fold with that fold held out, followed by one on all examples.

    ``examples`` is a bounded sample with ``key``, ``fold``, ``label`` and ``text`` columns. Each lexicon has
    at most a few terms per toxic example.
    """
    term_sets = checkpointed(map_texts(examples, _extract_terms, "terms array<string>"))
    terms = term_sets.select("key", "fold", "label", explode("terms").alias("term"))
    is_toxic = col("label") == 1
    held_out_folds = range(num_folds + 1)

    fold_counts = [
        struct(
            count_if(is_train).alias("texts"),
            count_if(is_train & is_toxic).alias("toxic"),
        )
        for is_train in (col("fold") != fold for fold in held_out_folds)
    ]
    term_counts = terms.groupBy("term").agg(array(*fold_counts).alias("counts"))
    bounds = transform(
        "counts",
        lambda stats: when(
            stats["toxic"] > 0,
            shrinkage.wilson_lower_bound(
                stats["toxic"] / stats["texts"], stats["texts"], LIFT_CONFIDENCE
            ),
        ),
    )
    threshold = base_rate + MIN_LIFT * (1 - base_rate)
    candidates = LookupTable(
        term_counts.select("term", bounds.alias("bounds")).where(
            array_max("bounds") >= threshold
        )
    )

    scored_terms = candidates.onto(terms.where(is_toxic), ["term"], spread_by="key")
    scored_terms = scored_terms.select(
        "key", "fold", "term", posexplode("bounds").alias("left_out", "bound")
    )
    eligible = scored_terms.where(
        (col("fold") != col("left_out")) & (col("bound") >= threshold)
    )
    window = Window.partitionBy(
        "key", "left_out", col("term").endswith(STEM_MARK)
    ).orderBy(desc("bound"), "term")
    top_terms = eligible.withColumn("place", row_number().over(window)).where(
        col("place") <= VOTES_PER_TEXT
    )
    selected_rows = top_terms.select("left_out", "term").distinct().collect()
    return [
        Lexicon.of([row.term for row in selected_rows if row.left_out == fold])
        for fold in held_out_folds
    ]
