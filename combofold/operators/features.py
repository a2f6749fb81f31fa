"""Feature lookup: role-prefixed feature tables joined onto experiment rows.

The experiment side stays narrow (ids, response and a few helper columns) until
the lookups. Feature rows travel packed, as one array per column type, and are
laid out as columns in the last step, so no shuffle or join moves wide rows.
A matrix can also stay packed, as text, and be laid out when it is read.
Both drug roles look up one packed table. It is broadcast when its measured
size fits; otherwise the join is a shuffle join, where adaptive execution
splits hot drugs or cell lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from combofold.config import CELL_LINE_PREFIX, DRUG_A_PREFIX, DRUG_B_PREFIX, Roles
from combofold.functions.expressions import quote
from combofold.operators.joins import entity_limit, fits_broadcast, maybe_broadcast


# Keeps the microseconds of times in packed text.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _c(name: str):
    return F.col(quote(name))


@dataclass(frozen=True)
class Packed:
    """Feature rows as a key ``__k`` and one array per column type, and the place of every column in them."""

    rows: DataFrame
    places: dict[str, tuple[str, int]]

    def as_text(self) -> Packed:
        """The same with each array as JSON text."""
        arrays = [F.to_json(c, JSON_OPTIONS).alias(c) for c in self.rows.columns[1:]]
        return Packed(self.rows.select("__k", *arrays), self.places)


@dataclass(frozen=True)
class Place:
    """Where a packed matrix holds a feature: place ``at`` of the array in ``column``, whose values are of type ``kind``."""

    name: str
    column: str
    at: int
    kind: str


def pack(features: DataFrame, key: str, columns: Sequence[str]) -> Packed:
    """The columns named, as one array per type."""
    by_type: dict[str, list[str]] = {}
    for field in features.schema.fields:
        if field.name in columns:
            by_type.setdefault(field.dataType.simpleString(), []).append(field.name)
    arrays = [f"array({', '.join(map(quote, names))}) AS __v{i}" for i, names in enumerate(by_type.values())]
    places = {name: (f"v{i}", at) for i, names in enumerate(by_type.values()) for at, name in enumerate(names)}
    return Packed(features.selectExpr(f"{quote(key)} AS __k", *arrays), places)


@dataclass(frozen=True)
class RoleTables:
    """Per role: a key column ``__k`` and the role-prefixed varying features; and both tables packed."""

    drug_a: DataFrame
    drug_b: DataFrame
    cell_line: DataFrame
    drugs: Packed
    cells: Packed

    def feature_columns(self) -> list[str]:
        return [c for t in (self.drug_a, self.drug_b, self.cell_line) for c in t.columns if c != "__k"]

    def places(self, wanted: Sequence[str] = ("drug_a", "drug_b", "cell_line")) -> list[Place]:
        """Where looked-up rows hold the features of the roles ``wanted``, in this order."""
        source = {"drug_a": (self.drugs, self.drug_a, DRUG_A_PREFIX), "drug_b": (self.drugs, self.drug_b, DRUG_B_PREFIX),
                  "cell_line": (self.cells, self.cell_line, CELL_LINE_PREFIX)}
        found = []
        for role in wanted:
            packed, table, prefix = source[role]
            for field in table.schema.fields[1:]:
                array, at = packed.places[field.name.removeprefix(prefix)]
                found.append(Place(field.name, f"__{role}_{array}", at, field.dataType.simpleString()))
        return found


def role_table(features: DataFrame, key: str, prefix: str, varying: set[str]) -> DataFrame:
    """``__k`` plus ``prefix + c`` for each column ``c`` whose prefixed name varies."""
    keep = [c for c in features.columns if c != key and prefix + c in varying]
    return features.selectExpr(f"{quote(key)} AS __k", *[f"{quote(c)} AS {quote(prefix + c)}" for c in keep])


def role_tables(drug_features: DataFrame, cell_line_features: DataFrame, varying: list[str],
                roles: Roles = Roles()) -> RoleTables:
    names = set(varying)

    def packed(features: DataFrame, key: str, *prefixes: str) -> Packed:
        return pack(features, key, {c for c in features.columns if c != key and any(p + c in names for p in prefixes)})

    return RoleTables(
        role_table(drug_features, roles.drug_key, DRUG_A_PREFIX, names),
        role_table(drug_features, roles.drug_key, DRUG_B_PREFIX, names),
        role_table(cell_line_features, roles.cell_line_key, CELL_LINE_PREFIX, names),
        packed(drug_features, roles.drug_key, DRUG_A_PREFIX, DRUG_B_PREFIX),
        packed(cell_line_features, roles.cell_line_key, CELL_LINE_PREFIX),
    )


def look_up(rows: DataFrame, tables: RoleTables, roles: Roles, wanted: Sequence[str],
            arrange: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``rows`` with the packed features of the roles ``wanted``; rows without a feature row are dropped.

    Broadcast lookups keep the rows where they are. If a table is too large for
    that, its lookup deals them anew, and ``arrange`` then puts them in their
    places again while their features are still packed.
    """
    source = {"drug_a": (roles.drug_a, tables.drugs), "drug_b": (roles.drug_b, tables.drugs),
              "cell_line": (roles.cell_line, tables.cells)}
    lookups = {True: [], False: []}
    for packed in (tables.drugs, tables.cells):
        using = [role for role in wanted if source[role][1] is packed]
        if not using:
            continue
        table, limit = packed.rows, entity_limit(rows)
        small = fits_broadcast(table, limit)
        if not small:  # the rows may use few of the entities
            table = used_feature_rows(table, "__k", rows, [source[role][0] for role in using])
            small = fits_broadcast(table, limit)
        lookups[small] += [(role, F.broadcast(table) if small else table) for role in using]
    out = rows
    for small in (False, True):
        for role, table in lookups[small]:
            named = table.select(*[F.col(c).alias(f"__{role}_{c[2:]}") for c in table.columns])
            out = out.join(named, _c(source[role][0]) == F.col(f"__{role}_k"))
        if arrange and not small and lookups[small]:
            out = arrange(out)
    return out


def _lay_out(places: Sequence[Place]) -> list[str]:
    return [f"{p.column}[{p.at}] AS {quote(p.name)}" for p in places]


def attach_features(rows: DataFrame, tables: RoleTables, roles: Roles = Roles(), wanted: Sequence[str] = ("drug_a", "drug_b", "cell_line"),
                    arrange: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``rows`` with the features of the roles ``wanted`` as columns, in this order; see ``look_up``."""
    found = look_up(rows, tables, roles, wanted, arrange)
    return found.selectExpr(*map(quote, rows.columns), *_lay_out(tables.places(wanted)))


def assemble_feature_matrix(rows: DataFrame, tables: RoleTables, roles: Roles = Roles(), carry: list[str] | None = None,
                            arrange: Callable[[DataFrame], DataFrame] | None = None, packed: bool = False) -> DataFrame:
    """Feature rows for experiment rows: ``carry`` columns, drug_a_*, drug_b_*, gene_*, response.

    Every row keeps its place through ``carry`` columns (e.g. ``row_id`` and
    ``fold``); rows whose ids have no feature row are dropped by the lookups.
    A ``packed`` matrix holds the features of each role and type as the JSON
    text of an array; ``unpack`` lays them out.
    """
    carry = list(carry or [])
    features = tables.feature_columns()
    taken = set(carry) | {roles.response}
    clash = [c for c in features if c in taken]
    if clash:
        raise ValueError(f"feature names clash with experiment columns: {clash}")
    ids = ("__a", "__b", "__c")  # a feature may bear the name of an id column
    narrow = rows.select(*map(_c, carry), *[_c(c).alias(name) for c, name in zip(roles.ids, ids)], _c(roles.response))
    named = replace(roles, drug_a=ids[0], drug_b=ids[1], cell_line=ids[2])
    if packed:
        texts = replace(tables, drugs=tables.drugs.as_text(), cells=tables.cells.as_text())
        features = list(dict.fromkeys(p.column for p in tables.places()))
        joined = look_up(narrow, texts, named, ("drug_a", "drug_b", "cell_line"), arrange)
    else:
        joined = attach_features(narrow, tables, named, arrange=arrange)
    return joined.selectExpr(*[quote(x) for x in carry + features + [roles.response]])


def unpack(matrix: DataFrame, places: Sequence[Place], columns: Sequence[str]) -> DataFrame:
    """The ``columns`` named of a packed matrix, features and others."""
    kinds = {p.column: p.kind for p in places}
    arrays = {c: F.from_json(c, f"array<{kind}>", JSON_OPTIONS) for c, kind in kinds.items()}
    others = [quote(c) for c in matrix.columns if c not in kinds]
    return matrix.withColumns(arrays).selectExpr(*others, *_lay_out(places)).select(*map(_c, columns))


def used_feature_rows(features: DataFrame, key: str, rows: DataFrame, id_columns: list[str]) -> DataFrame:
    """Feature rows whose key is used by ``rows`` in any of ``id_columns``.

    Cutting a feature table to the entities in use before the lookup keeps
    broadcasts small when a top-N filter or a fold selects few entities.
    """
    ids = rows.select(F.explode(F.array(*[_c(c) for c in id_columns])).alias("__id")).distinct()
    ids = maybe_broadcast(ids)
    return features.join(ids, _c(key) == F.col("__id"), "left_semi")
