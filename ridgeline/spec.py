"""Feature specification: which columns are label, excluded, categorical or numeric.

The roles, one-hot widths and vocabularies are declared, not learned from the
rows, so slot *i* of a feature vector means the same thing in every batch.
A spec is built from the ``feature_catalog`` table (181 rows, one per column);
collecting it to the driver is bounded by the schema, not by the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

LABEL = "target"

# Order of the one-hot blocks inside the feature vector (slots 0-31):
# object type, resource type, owner type, membership status, then the owner
# and author id buckets.  This is the model's fixed layout, independent of the
# catalogue's ordinal order of the categorical columns.
ONE_HOT_ORDER = (
    "instanceId_objectType_num",
    "audit_resourceType_num",
    "metadata_ownerType_num",
    "membership_status_num",
    "log_ownerId",
    "log_authorId",
)

# Raw column each derived categorical index is computed from.
CATEGORY_SOURCES = {
    "instanceId_objectType_num": "instanceId_objectType",
    "audit_resourceType_num": "audit_resourceType",
    "metadata_ownerType_num": "metadata_ownerType",
    "membership_status_num": "membership_status",
    "log_ownerId": "metadata_ownerId",
    "log_authorId": "metadata_authorId",
}

# Id buckets: categorical columns computed as rounded log10 of an id, not looked up.
ID_BUCKETS = frozenset({"log_ownerId", "log_authorId"})

# Declared vocabularies of the looked-up categories, in index order.  Used when
# the catalogue leaves a vocabulary out.
DEFAULT_VOCABULARIES = {
    "instanceId_objectType_num": ("Post", "Photo", "Video"),
    "audit_resourceType_num": ("3", "6", "7", "8", "14"),
    "metadata_ownerType_num": ("GROUP_OPEN_OFFICIAL", "GROUP_OPEN"),
    "membership_status_num": ("!", "A", "B", "I", "M", "P", "R", "Y"),
}

# The twelve derived columns, in catalogue order, appended after the raw ones.
DERIVED_COLUMNS = (
    "target",
    "createdTime",
    "auditedTime",
    "timeDelta",
    "createdHour",
    "auditedHour",
    "log_ownerId",
    "log_authorId",
    "instanceId_objectType_num",
    "audit_resourceType_num",
    "metadata_ownerType_num",
    "membership_status_num",
)

# Derived columns that are integers in the prepared table (and in messages).
INT_COLUMNS = frozenset(
    {
        "target",
        "timeDelta",
        "createdHour",
        "auditedHour",
        "instanceId_objectType_num",
        "audit_resourceType_num",
        "metadata_ownerType_num",
        "membership_status_num",
    }
)

EVENT_TIME = "audit_timestamp"
CREATED_TIME = "metadata_createdAt"


@dataclass(frozen=True)
class Categorical:
    name: str
    width: int
    source: str
    vocabulary: tuple[str, ...] | None

    @property
    def is_bucket(self) -> bool:
        return self.vocabulary is None


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles in catalogue order plus the one-hot layout."""

    columns: tuple[str, ...]
    roles: dict[str, str] = field(hash=False)
    categoricals: tuple[Categorical, ...]

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in DERIVED_COLUMNS)

    @property
    def exported(self) -> tuple[str, ...]:
        """Categorical and numeric columns in catalogue order (the message fields)."""
        return tuple(c for c in self.columns if self.roles[c] in ("categorical", "numeric"))

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if self.roles[c] == "numeric")

    @property
    def excluded(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if self.roles[c] == "excluded")

    @property
    def one_hot_width(self) -> int:
        return sum(c.width for c in self.categoricals)

    @property
    def width(self) -> int:
        return self.one_hot_width + len(self.numeric)

    def categorical(self, name: str) -> Categorical:
        for c in self.categoricals:
            if c.name == name:
                return c
        raise KeyError(name)


def spec_from_catalog(catalog: DataFrame) -> FeatureSpec:
    """Build the spec from a ``feature_catalog`` DataFrame (a fixed 181-row table)."""
    rows = sorted(
        catalog.select("column_name", "ordinal", "role", "n_classes", "vocabulary").collect(),
        key=lambda r: r["ordinal"],
    )
    columns = tuple(r["column_name"] for r in rows)
    roles = {r["column_name"]: r["role"] for r in rows}
    by_name = {r["column_name"]: r for r in rows}
    cats = []
    for name in ONE_HOT_ORDER:
        r = by_name[name]
        if r["role"] != "categorical" or r["n_classes"] is None:
            raise ValueError(f"catalogue does not declare {name} as a categorical column")
        if name in ID_BUCKETS:
            vocab = None
        elif r["vocabulary"] is not None:
            vocab = tuple(r["vocabulary"])
        else:
            vocab = DEFAULT_VOCABULARIES[name]
        cats.append(Categorical(name, int(r["n_classes"]), CATEGORY_SOURCES[name], vocab))
    declared = {r["column_name"] for r in rows if r["role"] == "categorical"}
    if declared != set(ONE_HOT_ORDER):
        raise ValueError(f"unexpected categorical columns in catalogue: {sorted(declared)}")
    return FeatureSpec(columns, roles, tuple(cats))
