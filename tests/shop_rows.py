"""A small shop without faults. All people, orders and numbers are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from shopframe.sources.tables import RAW_SCHEMAS

DAY = dt.datetime(2026, 5, 1, 12)
ZONED = DAY.replace(tzinfo=dt.timezone.utc)


def customer(i, **changes):
    return dict(id=i, public_code=f"C{i:011}", email=f"p{i}@shop.test", phone=None, full_name=f"P {i}", birth_date=None, loyalty_points=i * 10, rating=3,
                is_active=True, registered_at=ZONED, preferences="{}") | changes


def product(i, **changes):
    return dict(id=i, sku=f"S{i}", title=f"T{i}", description=None, category="books", tags="new", price=Decimal(i), weight_grams=None, stock_quantity=5,
                is_digital=False, manufactured_year=None, attributes="{}", created_at=DAY) | changes


def order(i, **changes):
    return dict(id=i, order_number=f"ORD-{i:010}", customer_id=1, status="new", payment_status="waiting", total_amount=Decimal(5), delivery_date=None,
                delivery_time_from=None, delivery_time_to=None, created_at=DAY, paid_at=None, delivery_details="{}", customer_comment=None) | changes


def line(i, **changes):
    return dict(id=i, order_id=1, product_id=1, quantity=2, unit_price=Decimal("2.50"), discount_percent=None) | changes


def event(i, **changes):
    return dict(id=i, order_id=1, event_type="paid", source_ip="10.0.0.1", payload=json.dumps({"amount": "5.00"}), created_at=ZONED) | changes


def table(spark, name, rows):
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r[f] for f in schema.names) for r in rows], schema)


def write_shop(spark, folder, **tables):
    """Write the given rows as raw tables, and one sound row for each table not given."""
    sound = {"store_customers": customer, "store_products": product, "store_orders": order, "store_order_items": line, "store_order_events": event}
    for name, make in sound.items():
        table(spark, name, tables.get(name, [make(1)])).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
