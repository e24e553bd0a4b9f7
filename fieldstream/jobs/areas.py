"""Jobs that sync the area and product tables with the imagery vendor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fieldstream.jobs.maintenance import cascade_delete
from fieldstream.operators.integrity import with_child_count
from fieldstream.operators.keys import flag_matches
from fieldstream.operators.vendor import get_latest_areas, get_active_area_products
from fieldstream.scratch import checkpoint_eagerly, staged
from fieldstream.session import run_concurrently
from fieldstream.sources.payloads import find_unusable_payloads
from fieldstream.sources.warehouse import Warehouse
from fieldstream.tables import AREAS, CATALOGUE, PRODUCTS, REJECTED_PAYLOAD_PARTS


def refresh_areas(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Insert the vendor's active areas and their products. Existing rows are never updated or deleted.

    Failed and unparseable responses are quarantined as rejected payload parts. Returns every stored area joined to
    its products, with flags for whether this run inserted them.
    """
    active_df = checkpoint_eagerly(get_active_area_products(payloads))
    rejected_df = find_unusable_payloads(payloads, "user", "products")
    with warehouse.transaction() as transaction:
        new_areas, new_products, _ = run_concurrently(
            warehouse.spark,
            lambda: transaction.insert_new(
                AREAS, active_df.select(AREAS.columns).distinct()
            ),
            lambda: transaction.insert_new(
                PRODUCTS, active_df.dropna(subset="product_id").select(PRODUCTS.columns)
            ),
            lambda: transaction.insert_new(REJECTED_PAYLOAD_PARTS, rejected_df),
        )
    areas = flag_matches(transaction.read(AREAS), new_areas, AREAS.key, "new_area")
    products = flag_matches(
        transaction.read(PRODUCTS), new_products, PRODUCTS.key, "new_product"
    )
    return areas.join(products, "area_id", "left").select(
        "area_id", "product_id", "area_name", "product_name", "new_area", "new_product"
    )


def delete_inactive_areas(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Delete areas that the vendor has deactivated, cascading to their products and catalogue rows.

    Returns every area with a `deleted` flag and its product and image counts before and after the delete.
    """
    with warehouse.transaction() as transaction:
        inactive_df = get_latest_areas(payloads).filter(~col("active"))
        areas = staged(
            flag_matches(
                transaction.read(AREAS).select("area_id"),
                inactive_df,
                AREAS.key,
                "deleted",
            )
        )
        products_before = transaction.read(PRODUCTS)
        images_before = transaction.read(CATALOGUE)
        cascade_delete(transaction, AREAS, areas.filter("deleted"))
    child_dfs = {
        "products_before": products_before,
        "products_after": transaction.read(PRODUCTS),
        "images_before": images_before,
        "images_after": transaction.read(CATALOGUE),
    }
    for count_column, child_df in child_dfs.items():
        areas = with_child_count(areas, child_df, "area_id", count_column)
    return areas
