"""Format-preserving PII pseudonymization using only Spark expressions.

Card numbers, bank accounts, phone and social security numbers, IPv4 addresses, dates and email
addresses are validated and then replaced using a keyed permutation. The mapping is one-to-one and
deterministic across documents and runs, and requires no lookup table or shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.llm.feistel import evaluate_once, permute
from wreckon.llm.frames import with_struct_fields
from wreckon.llm.pii_formats import PII_FORMATS, PiiFormat
from wreckon.operators.columns import named


def _build_replacement(
    value: Column, formats: Sequence[PiiFormat], key: str, inverse: bool
) -> Column:
    """Return a match's ``kind`` and replacement ``text``. Invalid matches are unchanged and have a null kind."""

    def replace(kind: Column) -> Column:
        def dispatch(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(F.when(kind == fmt.kind, build_expr(fmt)) for fmt in formats)
            )

        symbols = dispatch(lambda fmt: fmt.symbols(value))
        radices = dispatch(lambda fmt: fmt.radices(value))
        permuted = permute(symbols, radices, key, kind, inverse)
        formatted = evaluate_once(
            permuted,
            lambda new_symbols: dispatch(lambda fmt: fmt.write(value, new_symbols)),
        )
        return F.struct(
            kind.alias("kind"),
            F.when(kind.isNull(), value).otherwise(formatted).alias("text"),
        )

    kinds = (
        F.when(value.rlike(f"^{fmt.pattern}$"), F.when(fmt.is_valid(value), fmt.kind))
        for fmt in formats
    )
    return evaluate_once(F.coalesce(*kinds), replace)


def _rewrite(
    text: Column, formats: Sequence[PiiFormat], key: str, inverse: bool
) -> Column:
    """Return a struct of the rewritten ``text`` and its ``pseudonyms`` in order of appearance."""
    if not key:
        raise ValueError("Pseudonyms need a secret key.")
    pattern = r"(?<![\p{L}\p{N}])(?:" + "|".join(fmt.pattern for fmt in formats) + ")"
    # Cheap prefilter: every format contains a digit or "@", and most prose has neither.
    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    ).otherwise(F.array())

    def assemble(replacements: Column) -> Column:
        parts = F.zip_with(
            F.split(text, pattern),
            replacements["text"],
            lambda prefix, new: F.concat_ws("", prefix, new),
        )
        return F.struct(
            F.when(F.size(replacements) > 0, F.array_join(parts, ""))
            .otherwise(text)
            .alias("text"),
            F.filter(replacements, lambda match: match["kind"].isNotNull()).alias(
                "pseudonyms"
            ),
        )

    return evaluate_once(
        F.transform(
            matches, lambda value: _build_replacement(value, formats, key, inverse)
        ),
        assemble,
    )


def pseudonymize(
    docs: DataFrame,
    key: str,
    text_column: str = "text",
    formats: Sequence[PiiFormat] = PII_FORMATS,
) -> DataFrame:
    """Replace PII in the text and add ``pseudonyms``: the ``kind`` and ``text`` of each replacement, in order.

    Returns one row per input row, including duplicates; empty input gives empty output. Text is not
    truncated. Null or empty text is unchanged and has no pseudonyms. Other columns pass through,
    except that an existing ``pseudonyms`` column is overwritten.

    Original values are not returned, but anyone with ``key`` can recover them. A digest of the key
    appears in the query plan, so treat plans and event logs as being as sensitive as the key.
    """

    def rename(result: Column) -> Column:
        return F.struct(
            result["text"].alias(text_column), result["pseudonyms"].alias("pseudonyms")
        )

    return with_struct_fields(
        docs,
        evaluate_once(
            _rewrite(named(text_column).cast("string"), formats, key, False), rename
        ),
    )


def restore(
    docs: DataFrame,
    key: str,
    text_column: str = "text",
    formats: Sequence[PiiFormat] = PII_FORMATS,
) -> DataFrame:
    """Restore the original values in text that ``pseudonymize`` rewrote with the same key.

    Only formatting can be lost: "Jan" is restored as "January" if its pseudonym fell in May, the French
    "1er" usually becomes "1", and an incorrect ordinal such as "2th" is corrected.
    """
    return docs.withColumn(
        text_column,
        _rewrite(named(text_column).cast("string"), formats, key, True)["text"],
    )
