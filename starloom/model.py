"""Declarative description of the sales warehouse.

Everything the loader needs to know about a table lives here: which sale
fields feed it, the stored type and width of each column, the parts of its hash
key, its natural key and its merge policy.  The operators are generic over
these specs, so the pet-shop warehouse is one instance of a general loader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 46 fields of a flat sale record, in the order the loader emits them.
SALE_FIELDS = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed", "seller_first_name", "seller_last_name", "seller_email",
    "seller_country", "seller_postal_code", "store_name", "store_location", "store_city",
    "store_state", "store_country", "store_phone", "store_email", "supplier_name",
    "supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
    "supplier_city", "supplier_country", "product_name", "product_category",
    "product_brand", "product_color", "product_size", "product_material",
    "product_weight", "product_description", "pet_category", "product_price",
    "product_quantity", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date", "sale_date", "sale_quantity", "sale_total_price",
]

# Fields passed to the database without a cast: an absent field is NULL, not ''.
UNCAST_FIELDS = ("customer_age", "product_weight", "product_release_date", "product_expiry_date")

# Integer measures and the SQL type each is stored as.
INT_MEASURES = {"sale_quantity": "smallint", "product_reviews": "int", "product_quantity": "int"}

# Decimal measures and the (precision, scale) each is stored as.
DECIMAL_MEASURES = {"sale_total_price": (12, 2), "product_price": (12, 2), "product_rating": (3, 1)}


@dataclass(frozen=True)
class Column:
    """One stored column: its name, the sale field (or derived column) it comes
    from, its SQL type and, for text, its width (None = unlimited)."""

    name: str
    source: str
    sql_type: str = "string"
    width: int | None = None


@dataclass(frozen=True)
class Dimension:
    """A dimension table: hash key, stored columns, natural key and merge policy.

    policy is "overwrite" (a matching row takes the latest attributes, keeping
    its key) or "keep_first" (the first row of a natural key wins for good).
    """

    short: str
    table: str
    key: str
    columns: tuple[Column, ...]
    natural_key: tuple[str, ...]
    policy: str
    action: str = field(default="")

    @property
    def column_names(self) -> list[str]:
        return [self.key] + [c.name for c in self.columns]

    @property
    def attributes(self) -> list[str]:
        return [c.name for c in self.columns if c.name not in self.natural_key]


def _text(name: str, width: int | None, source: str | None = None) -> Column:
    return Column(name, source or name, "string", width)


CUSTOMER = Dimension(
    short="customer", table="dim_customer", key="customer_key",
    columns=(
        _text("customer_first_name", 200), _text("customer_last_name", 200),
        Column("customer_age", "customer_age", "smallint"),
        _text("customer_email", 255), _text("customer_country", 100),
        _text("customer_postal_code", 20),
    ),
    natural_key=("customer_email",), policy="overwrite", action="upsert",
)

SELLER = Dimension(
    short="seller", table="dim_seller", key="seller_key",
    columns=(
        _text("seller_first_name", 200), _text("seller_last_name", 200),
        _text("seller_email", 255), _text("seller_country", 100),
        _text("seller_postal_code", 20),
    ),
    natural_key=("seller_email",), policy="overwrite", action="upsert",
)

STORE = Dimension(
    short="store", table="dim_store", key="store_key",
    columns=(
        _text("store_name", 500), _text("store_location", 200), _text("store_city", 100),
        _text("store_state", 50), _text("store_country", 100), _text("store_phone", 30),
        _text("store_email", 255),
    ),
    natural_key=("store_name", "store_city", "store_country"), policy="overwrite", action="upsert",
)

SUPPLIER = Dimension(
    short="supplier", table="dim_supplier", key="supplier_key",
    columns=(
        _text("supplier_name", 500), _text("supplier_contact", 200), _text("supplier_email", 255),
        _text("supplier_phone", 30), _text("supplier_address", None), _text("supplier_city", 100),
        _text("supplier_country", 100),
    ),
    natural_key=("supplier_name", "supplier_email"), policy="overwrite", action="upsert",
)

PRODUCT = Dimension(
    short="product", table="dim_product", key="product_key",
    columns=(
        _text("product_name", 500), _text("product_category", 100), _text("product_brand", 200),
        _text("product_color", 50), _text("product_size", 20), _text("product_material", 100),
        Column("product_weight", "product_weight", "decimal(10,2)"),
        _text("product_description", None), _text("pet_category", 50),
        _text("supplier_key", 16),
    ),
    natural_key=("product_name", "product_brand", "product_size", "product_color", "supplier_key"),
    policy="keep_first", action="insert_if_new",
)

PET = Dimension(
    short="pet", table="dim_pet", key="pet_key",
    columns=(
        _text("pet_type", 50, "customer_pet_type"), _text("pet_name", 100, "customer_pet_name"),
        _text("pet_breed", 100, "customer_pet_breed"), _text("customer_key", 16),
    ),
    natural_key=("pet_type", "pet_name", "pet_breed", "customer_key"),
    policy="keep_first", action="insert_if_new",
)

DATE = Dimension(
    short="date", table="dim_date", key="date_key",
    columns=(
        Column("full_date", "full_date", "date"), Column("year", "year", "int"),
        Column("month", "month", "int"), Column("day", "day", "int"),
    ),
    natural_key=("full_date",), policy="keep_first", action="insert_if_new",
)

# Dimensions in the order a message's write attempts are issued.
DIMENSIONS = (CUSTOMER, SELLER, STORE, SUPPLIER, PRODUCT, DATE, PET)
DIMENSION_BY_TABLE = {d.table: d for d in DIMENSIONS}
DIMENSION_BY_SHORT = {d.short: d for d in DIMENSIONS}

FACT_TABLE = "fact_sales"
FACT_KEYS = ("customer_key", "seller_key", "product_key", "store_key", "date_key", "pet_key")
REQUIRED_FACT_KEYS = ("customer_key", "seller_key", "product_key", "store_key", "date_key")
FACT_COLUMNS = (
    ("sale_key", "bigint"), ("customer_key", "string"), ("seller_key", "string"),
    ("product_key", "string"), ("store_key", "string"), ("date_key", "string"),
    ("pet_key", "string"), ("quantity", "smallint"), ("total_price", "decimal(12,2)"),
    ("unit_price", "decimal(12,2)"), ("product_rating", "decimal(3,1)"),
    ("product_reviews", "int"), ("stock_quantity", "int"),
    ("product_release_date", "date"), ("product_expiry_date", "date"),
)

# Target order of write attempts for one message; the fact always comes last.
ROUTE_ORDER = ("dim_customer", "dim_seller", "dim_store", "dim_supplier",
               "dim_product", "dim_date", "dim_pet", FACT_TABLE)
ACTIONS = {d.table: d.action for d in DIMENSIONS} | {FACT_TABLE: "append"}

WAREHOUSE_TABLES = ("dim_customer", "dim_seller", "dim_store", "dim_supplier",
                    "dim_product", "dim_pet", "dim_date", FACT_TABLE)


def fact_ddl() -> str:
    return ", ".join(f"{n} {t}" for n, t in FACT_COLUMNS)


def dimension_ddl(dim: Dimension) -> str:
    cols = [f"{dim.key} string"] + [f"{c.name} {c.sql_type}" for c in dim.columns]
    return ", ".join(cols)


def table_ddl(table: str) -> str:
    if table == FACT_TABLE:
        return fact_ddl()
    return dimension_ddl(DIMENSION_BY_TABLE[table])
