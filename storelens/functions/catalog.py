"""Product-name expressions: taxonomy category, size and colour, master product.

All three are plain column expressions, evaluated where the rows already are.
Applying them per line costs a few regular expressions but no shuffle; the
alternative (distinct names, then a join back) would shuffle every line on
``item_name``, whose best seller alone holds a tenth of the lines.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size tokens recognised as whole words, in any case: letter sizes and waist sizes 26 to 52.
SIZE_PATTERN = r"(?i)\b(XS|S|M|L|XL|XXL|2XL|3XL|XXXL|4XL|5XL|2[6-9]|[34][0-9]|5[0-2])\b"

UNKNOWN = "Unknown"
OTHERS = "Others"
MAX_RULES = 10_000


def normalise_for_rules(text: Column) -> Column:
    """Lower case, ``_`` as a space, a space between a letter and the digits after it, trimmed."""
    t = F.lower(text)
    t = F.regexp_replace(t, "_", " ")
    t = F.regexp_replace(t, r"([a-z])([0-9])", "$1 $2")
    return F.trim(t)


def _normalise_word(word: str) -> str:
    w = word.strip().lower().replace("_", " ")
    return re.sub(r"([a-z])([0-9])", r"\1 \2", w)


def _word_regex(words: list[str]) -> str:
    alts = "|".join(r"\Q" + _normalise_word(w) + r"\E" for w in words if w and w.strip())
    return r"(?<![a-z0-9])(?:" + alts + r")(?![a-z0-9])"


@dataclass(frozen=True)
class Rule:
    rule_order: int
    main_category: str
    sub_category: str
    all_of: tuple[tuple[str, ...], ...]
    none_of: tuple[str, ...]


def load_rules(rules: DataFrame, limit: int = MAX_RULES) -> list[Rule]:
    """Read a taxonomy rule table (bounded: it is configuration, not data) in rule order."""
    rows = rules.select("rule_order", "main_category", "sub_category", "all_of", "none_of").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"rule table has more than {limit} rows; it is meant to be a small configuration table")
    out = [
        Rule(
            int(r["rule_order"]),
            r["main_category"],
            r["sub_category"],
            tuple(tuple(g or []) for g in (r["all_of"] or [])),
            tuple(r["none_of"] or []),
        )
        for r in rows
    ]
    return sorted(out, key=lambda r: r.rule_order)


def _rule_condition(text: Column, rule: Rule) -> Column:
    cond = F.lit(True)
    for group in rule.all_of:
        if not [w for w in group if w and w.strip()]:
            return F.lit(False)
        cond = cond & text.rlike(_word_regex(list(group)))
    banned = [w for w in rule.none_of if w and w.strip()]
    if banned:
        cond = cond & ~text.rlike(_word_regex(banned))
    return cond


# Name features are single column expressions. Each intermediate value (the
# segment array, the size position, the name without its size) is bound once
# with ``let`` -- a one-element array mapped by a lambda -- and referenced by
# its lambda variable. The expression therefore stays linear in size: the
# optimizer can push filters and join keys through it, or inline it into
# several places, without copying shared sub-expressions into an exponentially
# large tree.

def let(value: Column, fn) -> Column:
    """Bind ``value`` to a variable and evaluate ``fn(variable)`` (computes ``value`` once)."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def _strip_brackets(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, r"[\(\)\[\]]", ""))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def variant_struct(name: Column) -> Column:
    """struct(size, colour) read from the hyphen-separated segments of a product name."""
    segs = F.filter(F.transform(F.split(F.trim(name), "-"), lambda s: F.trim(s)), lambda s: s != "")
    any_size = F.upper(F.regexp_extract(F.coalesce(name, F.lit("")), SIZE_PATTERN, 1))

    def with_segments(sg: Column) -> Column:
        from_end = F.array_position(F.reverse(F.transform(sg, lambda s: s.rlike(SIZE_PATTERN))), F.lit(True))

        def with_index(i: Column) -> Column:
            seg_size = F.upper(F.regexp_extract(F.try_element_at(sg, i), SIZE_PATTERN, 1))
            raw_size = _strip_brackets(F.when(i > 0, seg_size).otherwise(F.when(any_size != "", any_size)))
            raw_colour = _strip_brackets(F.when(i > 1, F.try_element_at(sg, i - 1)))

            def finish(sc: Column) -> Column:
                sz, co = sc["s"], sc["c"]
                return F.struct(
                    F.when(_blank(sz), F.lit(UNKNOWN)).otherwise(sz).alias("size"),
                    F.when(_blank(co) | co.rlike(SIZE_PATTERN), F.lit(UNKNOWN)).otherwise(co).alias("colour"),
                )

            return let(F.struct(raw_size.alias("s"), raw_colour.alias("c")), finish)

        idx = F.when(from_end > 0, F.size(sg) - from_end + 1).otherwise(F.lit(0)).cast("int")
        return let(idx, with_index)

    return let(segs, with_segments)


_TAIL = r"^(.*)-\s*([^-]*?)\s*$"


def _drop_tail(m: Column, value: Column) -> Column:
    """struct(m, hit): ``m`` without a trailing '-' segment equal (any case) to ``value``."""
    hit = F.coalesce(
        m.rlike(_TAIL) & (value != F.lit(UNKNOWN)) & (F.lower(F.regexp_extract(m, _TAIL, 2)) == F.lower(value)), F.lit(False)
    )
    return F.struct(
        F.when(hit, F.regexp_replace(F.regexp_extract(m, _TAIL, 1), r"\s+$", "")).otherwise(m).alias("m"), hit.alias("hit")
    )


def master_name(name: Column) -> Column:
    """Master product name: the variant name without its trailing size and colour segments."""

    def with_variant(v: Column) -> Column:
        def with_trimmed(m0: Column) -> Column:
            def after_size(r1: Column) -> Column:
                def after_colour(r2: Column) -> Column:
                    def fallback(parts: Column) -> Column:
                        n = F.size(parts)
                        return (
                            F.when(n >= 3, F.array_join(F.slice(parts, 1, n - 2), "-"))
                            .when(n == 2, F.try_element_at(parts, F.lit(1)))
                            .otherwise(m0)
                        )

                    parts = F.filter(F.transform(F.split(m0, "-"), lambda s: F.trim(s)), lambda s: s != "")
                    m = F.when(r1["hit"] | r2["hit"], r2["m"]).otherwise(let(parts, fallback))
                    return F.regexp_replace(m, r"^[\s-]+|[\s-]+$", "")

                return let(_drop_tail(r1["m"], v["colour"]), after_colour)

            return let(_drop_tail(m0, v["size"]), after_size)

        return let(F.trim(name), with_trimmed)

    return let(variant_struct(name), with_variant)


def category_struct(name: Column, rules: list[Rule]) -> Column:
    """struct(main_category, sub_category, sort_order) of the first matching rule; 'Others' otherwise."""

    def pick(text: Column) -> Column:
        """1-based position in ``table``: 1 is 'Others', rule k is k + 1 (never null)."""
        idx = None
        for i, rule in enumerate(rules, start=2):
            c = _rule_condition(text, rule)
            idx = F.when(c, F.lit(i)) if idx is None else idx.when(c, F.lit(i))
        return F.lit(1) if idx is None else idx.otherwise(F.lit(1))

    def entry(main, sub, order) -> Column:
        return F.struct(
            F.lit(main).alias("main_category"), F.lit(sub).alias("sub_category"), F.lit(order).cast("int").alias("sort_order")
        )

    others = entry(OTHERS, OTHERS, None)
    if not rules:
        return others
    table = F.array(others, *[entry(r.main_category, r.sub_category, r.rule_order) for r in rules])
    return let(F.coalesce(normalise_for_rules(name), F.lit("")), lambda t: F.element_at(table, pick(t)))


def add_categories(df: DataFrame, name: str, rules: list[Rule], main: str = "main_category",
                   sub: str | None = "sub_category", order: str | None = None) -> DataFrame:
    """Add main category (and optionally subcategory and display order) of a name column."""
    tmp = "__cat"
    df = df.withColumn(tmp, category_struct(F.col(name), rules))
    cols = {main: F.col(tmp)["main_category"]}
    if sub:
        cols[sub] = F.col(tmp)["sub_category"]
    if order:
        cols[order] = F.col(tmp)["sort_order"]
    return df.withColumns(cols).drop(tmp)


def add_variants(df: DataFrame, name: str, size: str = "size", colour: str = "colour") -> DataFrame:
    tmp = "__var"
    df = df.withColumn(tmp, variant_struct(F.col(name)))
    return df.withColumns({size: F.col(tmp)["size"], colour: F.col(tmp)["colour"]}).drop(tmp)


def add_master(df: DataFrame, name: str, out: str = "master_name") -> DataFrame:
    return df.withColumn(out, master_name(F.col(name)))
