"""Schemas of the bank's source tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

Schema = Mapping[str, str]

CATEGORIES = ("grupo_edad", "desc_genero", "desc_segmento", "desc_tipo_de_vivienda")
DECLARED_AMOUNTS = (
    "ingresos_mensuales",
    "total_egresos_mensuales",
    "total_activos",
    "total_pasivos",
    "total_patrimonio",
)

# App event types (``tipo``) and pilot groups (``grupo``).
JOIN = "afiliacion"
LEAVE = "desafiliacion"
DEPOSIT = "aporte"
WITHDRAWAL = "retiro"
TREATED, CONTROL = "tratamiento", "control"

_SNAPSHOT = {"numero_id": "bigint", "fecha": "string", "saldo": "double"}
_PRODUCT_SNAPSHOT = {**_SNAPSHOT, "producto": "string"}

SCHEMAS: dict[str, Schema] = {
    "clientes": {
        "numero_id": "bigint",
        **dict.fromkeys(CATEGORIES, "string"),
        **dict.fromkeys(DECLARED_AMOUNTS, "double"),
    },
    "estimador_ing": {"numero_id": "bigint", "estimador_ingreso": "double"},
    "aho_cte": _PRODUCT_SNAPSHOT,
    "bolsillos": _SNAPSHOT,
    "fiducuenta": _SNAPSHOT,
    "inv_virtual_cdt": _PRODUCT_SNAPSHOT,
    "invesbot": _SNAPSHOT,
    "app_eventos": {
        "evento_id": "bigint",
        "numero_id": "bigint",
        "ts": "timestamp_ntz",
        "tipo": "string",
        "monto": "double",
    },
    "piloto": {
        "contacto_id": "bigint",
        "numero_id": "bigint",
        "ts": "timestamp_ntz",
        "grupo": "string",
        "canal": "string",
    },
    "restricciones": {
        "numero_id": "bigint",
        "tipo": "string",
        "desde": "date",
        "hasta": "date",
        "motivo": "string",
    },
}


@dataclass(frozen=True)
class Ledger:
    """A balance snapshot table and its mapping to columns of the customer base table.

    Attributes:
        table: name of the source table.
        prefix: prefix of its column names in the base table.
        product_words: maps each product total column to the keyword that identifies the product.
    """

    table: str
    prefix: str
    product_words: Mapping[str, str] = field(default_factory=dict, hash=False)


SAVINGS_LEDGERS = (
    Ledger(
        "aho_cte",
        "aho",
        {"aho_saldo_ahorro_sum": "AHORRO", "aho_saldo_corriente_sum": "CORRIENTE"},
    ),
    Ledger("bolsillos", "bol"),
)
INVESTMENT_LEDGERS = (
    Ledger("fiducuenta", "fidu"),
    Ledger(
        "inv_virtual_cdt",
        "cdt",
        {"cdt_only_saldo_sum": "CDT", "inv_virtual_saldo_sum": "VIRTUAL"},
    ),
    Ledger("invesbot", "inv"),
)
LEDGERS = SAVINGS_LEDGERS + INVESTMENT_LEDGERS

# The seven tables required by the monthly jobs.
CORE_TABLES = ("clientes", "estimador_ing", *(ledger.table for ledger in LEDGERS))


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{column} {data_type}" for column, data_type in schema.items())
