"""Source entity definitions: customers, products, orders and order lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from tillhouse.functions.cleaning import (
    email_address,
    iso_day,
    money,
    rate,
    trimmed,
    units,
)
from tillhouse.model.rules import QualityRule, Severity

# Valid email format and allowed values for customer segment and order status.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
SEGMENTS = ("Retail", "Premium")
COMPLETED, OPEN, CANCELLED = ORDER_STATUSES = ("completado", "en_proceso", "cancelado")


@dataclass(frozen=True)
class Field:
    """A source column with its bronze type and an optional cleaning function for silver."""

    name: str
    bronze_type: str
    clean: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class Entity:
    """A source record type. `name` is used for both its landing folder and its silver table."""

    name: str
    subject: str
    file_format: str
    key: str
    fields: tuple[Field, ...]
    rules: tuple[QualityRule, ...]

    @property
    def bronze_name(self) -> str:
        return f"{self.name}_raw"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


CUSTOMERS = Entity(
    name="clientes",
    subject="Customers",
    file_format="csv",
    key="customer_id",
    fields=(
        Field("customer_id", "bigint"),
        Field("nombre", "string", trimmed),
        Field("apellido", "string", trimmed),
        Field("email", "string", email_address),
        Field("ciudad", "string", trimmed),
        Field("pais", "string", trimmed),
        Field("fecha_registro", "string", iso_day),
        Field("segmento", "string", trimmed),
    ),
    rules=(
        QualityRule(
            "pk_customer_id_not_null", Severity.FAIL, "customer_id IS NOT NULL"
        ),
        QualityRule(
            "valid_email_format", Severity.DROP, rf"email RLIKE r'^{EMAIL_PATTERN}\z'"
        ),
        QualityRule("valid_segmento", Severity.WARN, f"segmento IN {SEGMENTS}"),
    ),
)

PRODUCTS = Entity(
    name="productos",
    subject="Products",
    file_format="csv",
    key="product_id",
    fields=(
        Field("product_id", "bigint"),
        Field("nombre_producto", "string", trimmed),
        Field("categoria", "string", trimmed),
        Field("subcategoria", "string", trimmed),
        Field("precio_unitario", "double", money),
        Field("proveedor", "string", trimmed),
        Field("stock_actual", "bigint", units),
    ),
    rules=(
        QualityRule("pk_product_id_not_null", Severity.FAIL, "product_id IS NOT NULL"),
        QualityRule("precio_valido", Severity.DROP, "precio_unitario > 0"),
        QualityRule("stock_no_negativo", Severity.WARN, "stock_actual >= 0"),
    ),
)

ORDERS = Entity(
    name="pedidos",
    subject="Order headers",
    file_format="json",
    key="order_id",
    fields=(
        Field("order_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("fecha_pedido", "string", iso_day),
        Field("canal_venta", "string", trimmed),
        Field("estado_pedido", "string", trimmed),
        Field("total_pedido", "double", money),
    ),
    rules=(
        QualityRule("pk_order_id_not_null", Severity.FAIL, "order_id IS NOT NULL"),
        QualityRule("total_pedido_no_negativo", Severity.DROP, "total_pedido >= 0"),
        QualityRule(
            "estado_pedido_valido", Severity.WARN, f"estado_pedido IN {ORDER_STATUSES}"
        ),
    ),
)

ORDER_LINES = Entity(
    name="detalle_pedidos",
    subject="Order lines",
    file_format="json",
    key="order_item_id",
    fields=(
        Field("order_item_id", "bigint"),
        Field("order_id", "bigint"),
        Field("product_id", "bigint"),
        Field("cantidad", "bigint", units),
        Field("precio_unitario", "double", money),
        Field("descuento", "double", rate),
    ),
    rules=(
        QualityRule(
            "pk_order_item_id_not_null", Severity.FAIL, "order_item_id IS NOT NULL"
        ),
        QualityRule(
            "fk_order_product_not_null",
            Severity.FAIL,
            "order_id IS NOT NULL AND product_id IS NOT NULL",
        ),
        QualityRule("cantidad_valida", Severity.DROP, "cantidad > 0"),
    ),
)

ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES)
