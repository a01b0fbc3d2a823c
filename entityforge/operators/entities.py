"""Select entities by type, filter their properties, and assemble them into nested records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, inline, lit, struct

from entityforge import vocabulary as v
from entityforge.functions.arrays import empty_if_null, collect_sorted_set
from entityforge.functions.triples import (
    has_predicate,
    is_text_of,
    links_by,
    states_type,
)
from entityforge.plans.joins import skew_join, union_all


@dataclass(frozen=True)
class EntitySpec:
    """Defines which entities belong to a role and which of their properties to select.

    Attributes:
        role: Name of the role in reports.
        types: An entity with any of these types is a member.
        texts: Predicates for which only literals in ``language`` are kept.
        values: Predicates whose objects are kept unchanged.
        references: Predicates that point to other entities.
        language: The exact language tag for ``texts`` and for the names of referenced entities.
        mentions: Substrings for loose matching, used for graphs with unreliable types. An object
            under any predicate matches if it contains one of them. If none are given, it matches
            if it has no language tag and equals one of ``types``.
        keep_empty: Whether a member with none of these properties is still reported.
    """

    role: str
    types: tuple[str, ...]
    texts: tuple[str, ...] = ()
    values: tuple[str, ...] = ()
    references: tuple[str, ...] = ()
    language: str = v.ENGLISH
    mentions: tuple[str, ...] = ()
    keep_empty: bool = False

    @property
    def predicates(self) -> tuple[str, ...]:
        """All predicates selected for the role."""
        return self.texts + self.values + self.references

    def marks_member(self, loose: bool = False) -> Column:
        """Return whether a triple makes its subject a member, by exact type or loose matching."""
        if not loose:
            return states_type(*self.types)
        if not self.mentions:
            return col("object").isin(*self.types) & col("lang").isNull()
        return reduce(or_, (col("object").contains(text) for text in self.mentions))

    def selects_own_value(self) -> Column:
        """Return whether a triple matches ``texts`` or ``values``."""
        return is_text_of(*self.texts, language=self.language) | has_predicate(
            *self.values
        )

    def selects(self) -> Column:
        """Return whether a triple matches ``texts``, ``values`` or ``references``."""
        return self.selects_own_value() | has_predicate(*self.references)


BOOKS = EntitySpec(
    role="book",
    types=(v.BOOK,),
    texts=(v.NAME, v.DESCRIPTION),
    values=(v.FIRST_PUBLISHED,),
    references=(v.BOOK_AUTHOR, v.BOOK_GENRE, v.BOOK_EDITIONS),
)
EDITIONS = EntitySpec(
    role="edition",
    types=(v.EDITION,),
    texts=(v.NAME,),
    values=(v.ISBN13, v.EDITION_DATE),
    mentions=(v.EDITION,),
    keep_empty=True,
)
NAMED = EntitySpec(
    role="named",
    types=(v.AUTHOR, v.GENRE),
    texts=(v.NAME,),
    mentions=(v.AUTHOR, v.BOOK_GENRE),
    keep_empty=True,
)
FILMS = EntitySpec(
    role="film",
    types=(v.FILM,),
    texts=(v.NAME, v.DESCRIPTION),
    values=(v.RELEASE_DATE,),
    references=(v.DIRECTED_BY, v.ADAPTED_FROM),
)
CATALOG_ROLES = (BOOKS, EDITIONS, NAMED)


def get_ids_by_type(
    triples: DataFrame, *types: str, name: str = "subject"
) -> DataFrame:
    """Return the distinct ids that have any of the given types, in a column called ``name``."""
    return (
        triples.filter(states_type(*types))
        .select(col("subject").alias(name))
        .distinct()
    )


def filter_by_entity_type(
    df: DataFrame, id_col: str, triples: DataFrame, *types: str
) -> DataFrame:
    """Keep the rows whose ``id_col`` refers to an entity with any of the given types."""
    return skew_join(
        df, get_ids_by_type(triples, *types, name=id_col), id_col, "left_semi"
    )


def select_properties(
    triples: DataFrame, spec: EntitySpec, loose: bool = False
) -> DataFrame:
    """Return the triples that ``spec`` selects for its members, without deduplicating."""
    member_ids = triples.filter(spec.marks_member(loose)).select("subject").distinct()
    return skew_join(triples.filter(spec.selects()), member_ids, "subject", "left_semi")


def get_role_membership(
    triples: DataFrame, specs: Sequence[EntitySpec] = CATALOG_ROLES
) -> DataFrame:
    """Return exact and loose match flags for each role and subject where either is true."""
    membership_checks = [
        struct(
            lit(spec.role).alias("entity_role"),
            spec.marks_member().alias("by_type"),
            spec.marks_member(loose=True).alias("by_pattern"),
        )
        for spec in specs
    ]
    return (
        triples.select("subject", inline(array(*membership_checks)))
        .filter(col("by_type") | col("by_pattern"))
        .groupBy("entity_role", "subject")
        .agg(
            bool_or("by_type").alias("by_type"),
            bool_or("by_pattern").alias("by_pattern"),
        )
    )


def get_role_properties(
    triples: DataFrame, specs: Sequence[EntitySpec] = CATALOG_ROLES
) -> DataFrame:
    """Return the distinct selected properties for each role and member.

    For roles with ``keep_empty``, a member with no selected properties gets one row with a null
    predicate and object.
    """

    def select_for_role(spec: EntitySpec) -> DataFrame:
        properties = select_properties(triples, spec)
        if spec.keep_empty:
            nonempty_ids = triples.filter(spec.selects()).select("subject").distinct()
            empty_ids = get_ids_by_type(triples, *spec.types).join(
                nonempty_ids, "subject", "left_anti"
            )
            properties = union_all([properties, empty_ids])
        return properties.select(
            lit(spec.role).alias("entity_role"), "subject", "predicate", "object"
        )

    return union_all(map(select_for_role, specs)).distinct()


def assemble_entities(triples: DataFrame, spec: EntitySpec) -> DataFrame:
    """Build one ``(entity_id, properties, refs)`` record per member with any selected property.

    ``refs`` lists the member's references with their targets' names, regardless of target type.
    """
    selected = select_properties(triples, spec)
    refs = selected.filter(links_by(*spec.references)).select(
        "subject", "predicate", col("object").alias("id")
    )
    all_names = triples.filter(is_text_of(v.NAME, language=spec.language)).select(
        col("subject").alias("id"), "object"
    )
    target_names = (
        skew_join(all_names, refs.select("id").distinct(), "id", "left_semi")
        .groupBy("id")
        .agg(collect_sorted_set("object").alias("names"))
    )
    named_refs = skew_join(refs, target_names, "id", "left").select(
        "subject",
        struct("predicate", "id", empty_if_null("names").alias("names")).alias("ref"),
    )
    properties = (
        selected.filter(spec.selects_own_value())
        .groupBy("subject", "predicate")
        .agg(collect_sorted_set("object").alias("objects"))
        .select("subject", struct("predicate", "objects").alias("property"))
    )
    return (
        union_all([properties, named_refs])
        .groupBy(col("subject").alias("entity_id"))
        .agg(
            collect_sorted_set("property").alias("properties"),
            collect_sorted_set("ref").alias("refs"),
        )
    )
