"""Groups spelling variants: each word with its near words and the frequent form behind it.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  They are found through permuterm rotations.  A word marked with an end
sign is turned round at every place; the same rotations less the character that
comes last skip one character of the word.  Sorted, a rotation and the words that
reach it by skipping a character stand together: those are all near each other.
Such a group holds at most one word for each character of the alphabet, and a scan
gives each member the number of the others and the best of them, not the pairs.

Rows with a null word or count are left out, and counts of repeated words are
added up.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.llm import textscan as ts
from sparkworks.session import checkpoint_dir

#: Marks the end of a word in its rotations; no word may hold it.
END = "\0"
#: Rotations longer than this are known by their first characters and a digest.
ROTATION = 48

#: Bytes of the letters A-Z, a-z and U+00C0 to U+00FF, the latter two bytes long.
_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[0x80:0xC0] = _LETTERS[0xC3] = True


def letter_runs(part: ts.Slice, fold: bool = True) -> tuple[ts.Words, np.ndarray]:
    """Maximal runs of letters in each row, and the bytes that they point into."""
    data = ts.FOLD[part.data] if fold else part.data.copy()
    # The second byte of other characters is no letter.
    other = (data & 0xC0) == 0x80
    other[1:] &= part.data[:-1] != 0xC3
    data[other] = 0
    return ts.split_words(data, part.bounds, _LETTERS, fold=False), data


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of the runs of letters in whole texts, A-Z in lower case.

    Words of fewer than ``min_length`` characters or ``min_count`` places are left
    out.  Null and empty texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ts.text_slices(batches):
            words, data = letter_runs(part)
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            long = np.flatnonzero(characters[words.ends] - characters[words.starts] >= min_length)
            _, first, n = np.unique(words.codes[long], return_index=True, return_counts=True)
            content, spots = data.tobytes(), long[first]
            found = [content[a:b] for a, b in zip(words.starts[spots].tolist(), words.ends[spots].tolist())]
            yield pa.record_batch({"word": pa.array(found, pa.binary()).cast(pa.string()), "n": pa.array(n, pa.int64())})

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _near_words(words: DataFrame) -> DataFrame:
    """``id``, number of near words and the best of them, from ``id``, ``word`` and ``n``; none without."""
    # Each place i of a word gives two rotations: as it is, and skipping the character there.
    turn, word = F.col("_turn"), F.col("word")
    place, skips = F.shiftright(turn, 1), turn.bitwiseAND(1)
    turned = words.select("id", "n", "word", F.explode(F.sequence(F.lit(0), 2 * F.length("word"))).alias("_turn"))
    rotation = F.concat(word.substr(place + skips + 1, F.length(word)), F.lit(END), word.substr(F.lit(1), place))
    # Skipping any character of a run gives the same word, which counts at the first one.
    again = (place > 0) & (word.substr(place, F.lit(1)) == word.substr(place + 1, F.lit(1)))
    rows = turned.select(
        F.when(F.length(rotation) > ROTATION, F.concat(F.left(rotation, F.lit(ROTATION)), F.sha2(rotation, 256)))
        .otherwise(rotation).alias("rotation"),
        F.struct((-F.col("n")).alias("rare"), "id").alias("member"),
        F.when(skips == 0, "whole").when(again, "again").otherwise("skips").alias("kind"))

    group = Window.partitionBy("rotation")
    ordered = group.orderBy("member")
    first = F.first("member").over(ordered)
    others = F.when(F.col("kind") == "whole", F.count_if(F.col("kind") == "skips").over(group)).otherwise(
        F.count_if(F.col("kind") != "whole").over(group) - 1
        + F.when(F.col("kind") == "skips", F.count_if(F.col("kind") == "whole").over(group)).otherwise(0))
    scanned = rows.select("member", others.alias("others"), F.when(
        first == F.col("member"), F.lead("member").over(ordered)).otherwise(first).alias("best"))
    return (scanned.where(F.col("best").isNotNull()).groupBy(F.col("member.id").alias("id"))
            .agg(F.sum("others").alias("n_near"), F.min("best").alias("best"))
            .select("id", "n_near", F.col("best.id").alias("form_id"), (-F.col("best.rare")).alias("form_n")))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``id`` and ``root_id``, the end of each chain of ``id`` to ``form_id``.

    Every round doubles the steps taken.  Chains are short, since each form is
    several times as frequent as the one before, and never run in circles.
    """
    reached = forms.select("id", F.col("form_id").alias("root_id")).checkpoint()
    while True:
        ahead = reached.select(F.col("id").alias("root_id"), F.col("root_id").alias("_next"))
        if not reached.join(ahead, "root_id", "left_semi").limit(1).count():
            return reached
        reached = reached.join(ahead, "root_id", "left").select(
            "id", F.coalesce("_next", "root_id").alias("root_id")).checkpoint()


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of a table of ``word`` and ``n``.

    The form of a word is its most frequent near word, if that is at least
    ``ratio`` (above 1) times as frequent, else null with ``form_n``; of equally
    frequent ones the first in code-point order.  The root is the last form reached
    from form to form, or the word itself.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than the word")
    checkpoint_dir(words.sparkSession)
    # Ids ascend with the words: ranges follow each other, and so do the rows within one.
    counted = words.where(F.col("word").isNotNull() & F.col("n").isNotNull()).groupBy("word").agg(F.sum("n").alias("n"))
    known = counted.repartitionByRange("word").sortWithinPartitions("word").select(
        F.monotonically_increasing_id().alias("id"), "word", "n").checkpoint()
    near = known.select("id", "n").join(_near_words(known), "id").withColumn(
        "form_id", F.when(F.col("form_n") >= ratio * F.col("n"), F.col("form_id"))).drop("n").checkpoint()
    roots = _last_forms(near.where(F.col("form_id").isNotNull()))

    def named(name: str) -> DataFrame:
        return known.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))

    return (known.join(near, "id", "left").join(roots, "id", "left")
            .join(named("form"), "form_id", "left").join(named("root"), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    F.when(F.col("form").isNotNull(), F.col("form_n")).alias("form_n")))
