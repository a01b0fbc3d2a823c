"""Parse query strings in the classic query syntax into a table of nested groups and clauses.

Tokens are exploded into rows, and window functions over each search assign them to parent groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    lag,
    last,
    lead,
    least,
    length,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    when,
)

from entityforge.functions.patterns import is_valid_regex
from entityforge.functions.query_syntax import (
    to_wildcard_pattern,
    has_wildcard,
    tokenize_query,
    parse_token,
    unescape_text,
)
from entityforge.functions.text import terms, strip_delimiters

# Columns that define what a clause matches, independent of the search it belongs to.
CLAUSE_DEFINITION_COLUMNS = ("form", "field", "term", "term2", "distance", "excluded")
DEFAULT_MAX_EDITS = 2
_MAX_DISTANCE = 2**30


def _has_part(part: str) -> Column:
    return col(part) != ""


def _is_open_paren() -> Column:
    return col("parenthesis") == "("


def _is_close_paren() -> Column:
    return col("parenthesis") == ")"


def _parse_distance() -> Column:
    return ltrim("distance", lit("~")).try_cast("double")


def _is_fuzzy() -> Column:
    return _has_part("word") & _has_part("distance") & ~has_wildcard(col("word"))


def tokenize_query_strings(searches: DataFrame) -> DataFrame:
    """Return one row per token, with a unique ``node`` id and its nesting ``level``.

    Each query is wrapped in parentheses so that it has a single root group at level 0.
    """
    text = concat(lit("("), coalesce("query_text", lit("")), lit(")"))
    search_window = Window.partitionBy("search_id").orderBy("place")
    depth = count_if(_is_open_paren()).over(search_window) - count_if(
        _is_close_paren()
    ).over(search_window)
    return (
        searches.withColumn("tokens", tokenize_query(text))
        .withColumn("is_whole", array_join("tokens", "") == text)
        .select(
            "search_id",
            "field",
            "is_whole",
            posexplode("tokens").alias("place", "token"),
        )
        .withColumns(parse_token("token"))
        .withColumn("level", depth - _is_open_paren().cast("int"))
        .withColumn("starts_group", lag(_is_open_paren(), 1, False).over(search_window))
        .withColumn("is_last", lead("place").over(search_window).isNull())
        .withColumn("node", monotonically_increasing_id())
        .drop("token")
    )


def find_invalid_searches(tokens: DataFrame) -> DataFrame:
    """Return the ids of searches with syntax errors.

    Errors are missing clauses, unexpected characters, dangling operators, unbalanced parentheses,
    a regex that doesn't compile, or a distance that is invalid for its token.
    """
    closes_root = _is_close_paren() & (col("level") == 0)
    is_invalid = (
        ~col("is_whole")
        | (closes_root != col("is_last"))
        | (col("starts_group") & (_has_part("conjunction") | _is_close_paren()))
        | (
            _is_close_paren()
            & (
                _has_part("conjunction")
                | _has_part("modifier")
                | _has_part("field_name")
            )
        )
        | (_is_open_paren() & _has_part("boost"))
        | ((_has_part("parenthesis") | _has_part("low")) & _has_part("distance"))
        | (_is_fuzzy() & (_parse_distance() > 1) & (_parse_distance() % 1 != 0))
        | (_has_part("regex") & ~is_valid_regex(strip_delimiters(col("regex"))))
    )
    return tokens.filter(is_invalid).select("search_id").distinct()


def _build_clause_columns() -> dict[str, Column]:
    """Build the column expressions that convert a token to a clause definition."""
    word = col("word")
    text = col("text")
    text_terms = terms("text")

    def parse_bound(part: str) -> Column:
        unquoted = regexp_replace(part, r'(?s)\A"(.*)"\z', "$1")
        return when(col(part) != "*", lower(unescape_text(unquoted)))

    form = (
        when(_has_part("parenthesis"), "group")
        .when(_has_part("regex"), "regex")
        .when(_has_part("low"), "range")
        .when(has_wildcard(word), "wildcard")
        .when(_is_fuzzy(), "fuzzy")
        .when(size(text_terms) == 1, "term")
        .when(
            size(text_terms) > 1,
            when(_has_part("phrase"), "phrase").otherwise("compound"),
        )
    )
    term = coalesce(
        when(_has_part("regex"), strip_delimiters(col("regex"))),
        when(_has_part("low"), parse_bound("low")),
        when(has_wildcard(word), to_wildcard_pattern(word)),
        when(_is_fuzzy(), text),
        when(~_has_part("low"), array_join(text_terms, " ")),
    )
    exclusive_bounds = array(
        when(col("low_bracket") == "{", parse_bound("low")),
        when(col("high_bracket") == "}", parse_bound("high")),
    )
    # A fractional distance is a minimum similarity. Use decimals so that 0.8 * 5 is exactly 4.
    min_similarity = ltrim("distance", lit("~")).try_cast("decimal(21, 20)")
    is_similarity = _is_fuzzy() & (_parse_distance() > 0) & (_parse_distance() < 1)
    explicit_distance = when(
        is_similarity, floor((1 - min_similarity) * length(text))
    ).otherwise(_parse_distance())
    distance = coalesce(
        explicit_distance, when(_is_fuzzy(), DEFAULT_MAX_EDITS).otherwise(0)
    )
    return {
        "form": form,
        "term": term,
        "term2": when(_has_part("high"), parse_bound("high")),
        "distance": least(distance, lit(_MAX_DISTANCE)).cast("int"),
        "excluded": array_compact(exclusive_bounds),
    }


def build_tree_nodes(tokens: DataFrame) -> DataFrame:
    """Build the group and clause nodes of valid searches, dropping empty groups and clauses.

    Each row has ``search_id``, ``node``, ``parent`` and ``level``, its ``occur`` and ``boost``
    within the parent, and the ``CLAUSE_DEFINITION_COLUMNS``. Groups have the form ``group``.
    """
    # Within a level, a closing parenthesis directly follows its matching opening parenthesis.
    level_window = Window.partitionBy("search_id", "level").orderBy("place")
    search_window = Window.partitionBy("search_id").orderBy("place")
    closing_paren = lead(struct("place", "boost", "n_clauses")).over(level_window)
    nodes = (
        tokens.withColumn("text", unescape_text(concat("word", "phrase")))
        .withColumns(_build_clause_columns())
        .withColumn("n_clauses", count_if(col("form") != "group").over(search_window))
        .withColumn("closing", when(_is_open_paren(), closing_paren))
        .withColumn("boost", coalesce("closing.boost", "boost").try_cast("double"))
        .filter(~_is_close_paren())
    )

    # Copy each opening parenthesis one level down, where it directly precedes the group's children.
    is_and = col("conjunction").isin("AND", "&&") & ~col("is_copy")
    is_required = (
        (col("modifier") == "+") | is_and | lead(is_and, 1, False).over(level_window)
    )
    occur = when(col("modifier").isin("-", "!", "NOT"), "must_not").when(
        is_required, "must"
    )
    copy_flags = when(_is_open_paren(), lit([False, True])).otherwise(lit([False]))
    is_empty_group = col("closing.n_clauses").eqNullSafe(col("n_clauses"))
    tree_nodes = (
        nodes.withColumn("is_copy", explode(copy_flags))
        .withColumn("level", col("level") + col("is_copy").cast("int"))
        .withColumn(
            "parent", last(when(col("is_copy"), col("node")), True).over(level_window)
        )
        .withColumn("occur", occur.otherwise("should"))
        .filter(~col("is_copy") & col("form").isNotNull() & ~is_empty_group)
    )
    return _split_compound_terms(_resolve_fields(tree_nodes, nodes))


def _resolve_fields(tree_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Resolve each clause's field, falling back to the nearest group with one, then the search."""
    scopes = nodes.filter(_is_open_paren() & _has_part("field_name")).select(
        "search_id",
        struct("place", "field_name").alias("scope"),
        explode(sequence("place", "closing.place")).alias("inside"),
    )
    inherited_fields = scopes.groupBy("search_id", col("inside").alias("place")).agg(
        F.max("scope")["field_name"].alias("group_field")
    )
    explicit_field = coalesce(
        when(_has_part("field_name"), col("field_name")), "group_field"
    )
    is_match_all = (
        (col("form") == "wildcard") & (col("field") == "*") & (col("word") == "*")
    )
    return (
        tree_nodes.join(inherited_fields, ["search_id", "place"], "left")
        .withColumn("field", coalesce(unescape_text(explicit_field), "field"))
        .withColumn("form", when(is_match_all, "all").otherwise(col("form")))
        .select(
            "search_id",
            "node",
            "parent",
            "level",
            "occur",
            "boost",
            *CLAUSE_DEFINITION_COLUMNS,
        )
    )


def _split_compound_terms(nodes: DataFrame) -> DataFrame:
    """Expand each multi-term word, such as an unquoted date, into an OR of its terms.

    A required word becomes a group of optional terms. Any other word is replaced by its terms.
    """
    is_compound = col("form") == "compound"
    is_part = col("part") != ""
    is_required = col("occur") == "must"
    split_terms = split("term", " ")
    parts = when(~is_compound, lit([""])).otherwise(
        when(is_required, array_append(split_terms, "")).otherwise(split_terms)
    )
    child_overrides = {
        "parent": col("node"),
        "level": col("level") + 1,
        "occur": lit("should"),
        "boost": lit(None),
    }
    is_child = is_part & is_required
    updates = {
        name: when(is_child, value).otherwise(col(name))
        for name, value in child_overrides.items()
    }
    term = when(is_part, col("part")).otherwise(col("term"))
    form = when(is_part, "term").when(is_compound, "group").otherwise(col("form"))
    return (
        nodes.withColumn("part", explode(parts))
        .withColumns(updates | {"form": form, "term": term})
        .drop("part")
    )
