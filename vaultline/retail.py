"""The retail shop's vault model: 12 captured tables, 7 hubs, 7 links and 12 satellites.

Satellite attributes are listed in hash order with the declared column types
that the type checks enforce.  Key aliases give, per hub, the image fields that
may carry its business key, in priority order.
"""

from __future__ import annotations

from vaultline.model import Column, Hub, Link, LinkParent, Satellite, SourceTable, VaultModel


def _cols(spec: str) -> tuple[Column, ...]:
    out = []
    for part in spec.split(";"):
        name, typ = part.strip().split(" ", 1)
        out.append(Column(name, typ.strip()))
    return tuple(out)


UUID = "uuid"
SOURCE_CODES = ("user_service", "order_service", "logistics_service")

HUBS = (
    Hub("hub_user", Column("user_external_id", UUID)),
    # Image fields that may carry an address key, in priority order.
    Hub("hub_address", Column("address_external_id", UUID),
        ("address_external_id", "delivery_address_external_id", "destination_address_external_id")),
    Hub("hub_product", Column("product_sku", "varchar(100)")),
    Hub("hub_order", Column("order_external_id", UUID)),
    # Image fields that may carry a warehouse code, in priority order.
    Hub("hub_warehouse", Column("warehouse_code", "varchar(50)"),
        ("warehouse_code", "origin_warehouse_code", "location_code")),
    # Image fields that may carry a pickup point code, in priority order.
    Hub("hub_pickup_point", Column("pickup_point_code", "varchar(50)"),
        ("pickup_point_code", "destination_pickup_point_code", "location_code")),
    Hub("hub_shipment", Column("shipment_external_id", UUID)),
)

LINK_USER_ADDRESS = Link("link_user_address", (LinkParent("hub_user", "user_external_id"),
                                               LinkParent("hub_address", "address_external_id")))
LINK_ORDER_USER = Link("link_order_user", (LinkParent("hub_order", "order_external_id"),
                                           LinkParent("hub_user", "user_external_id")))
LINK_ORDER_ADDRESS = Link("link_order_address", (LinkParent("hub_order", "order_external_id"),
                                                 LinkParent("hub_address", "delivery_address_external_id")))
LINK_ORDER_PRODUCT = Link("link_order_product", (LinkParent("hub_order", "order_external_id"),
                                                 LinkParent("hub_product", "product_sku")))
LINK_SHIPMENT_ORDER = Link("link_shipment_order", (LinkParent("hub_shipment", "shipment_external_id"),
                                                   LinkParent("hub_order", "order_external_id")))
LINK_SHIPMENT_WAREHOUSE = Link("link_shipment_warehouse", (LinkParent("hub_shipment", "shipment_external_id"),
                                                           LinkParent("hub_warehouse", "origin_warehouse_code")))
LINK_SHIPMENT_PICKUP_POINT = Link("link_shipment_pickup_point",
                                  (LinkParent("hub_shipment", "shipment_external_id"),
                                   LinkParent("hub_pickup_point", "destination_pickup_point_code")))

LINKS = (LINK_USER_ADDRESS, LINK_ORDER_USER, LINK_ORDER_ADDRESS, LINK_ORDER_PRODUCT,
         LINK_SHIPMENT_ORDER, LINK_SHIPMENT_WAREHOUSE, LINK_SHIPMENT_PICKUP_POINT)

# Satellite attributes in hash order, with their declared types.
SAT_USER_DETAILS = Satellite("sat_user_details", "hub_user", _cols(
    "email varchar(255); first_name varchar(100); last_name varchar(100); phone varchar(20); date_of_birth date; "
    "registration_date timestamp; status varchar(50)"))
SAT_USER_STATUS_HISTORY = Satellite("sat_user_status_history", "hub_user", _cols(
    "old_status varchar(50); new_status varchar(50); change_reason varchar(200); changed_at timestamp; "
    "changed_by varchar(100); session_id varchar(100); ip_address inet; user_agent text"))
SAT_ADDRESS_DETAILS = Satellite("sat_address_details", "hub_address", _cols(
    "address_type varchar(50); country varchar(100); region varchar(100); city varchar(100); "
    "street_address varchar(200); postal_code varchar(20); apartment varchar(50); is_default boolean"))
SAT_PRODUCT_DETAILS = Satellite("sat_product_details", "hub_product", _cols(
    "product_name varchar(200); category varchar(100); brand varchar(100); price decimal(10,2); currency varchar(3); "
    "weight_grams int; dimensions_length_cm decimal(10,2); dimensions_width_cm decimal(10,2); "
    "dimensions_height_cm decimal(10,2); is_active boolean"))
SAT_ORDER_DETAILS = Satellite("sat_order_details", "hub_order", _cols(
    "order_number varchar(50); order_date timestamp; status varchar(50); subtotal decimal(10,2); "
    "tax_amount decimal(10,2); shipping_cost decimal(10,2); discount_amount decimal(10,2); "
    "total_amount decimal(10,2); currency varchar(3); delivery_type varchar(50); expected_delivery_date date; "
    "actual_delivery_date date; payment_method varchar(50); payment_status varchar(50)"))
SAT_ORDER_STATUS_HISTORY = Satellite("sat_order_status_history", "hub_order", _cols(
    "old_status varchar(50); new_status varchar(50); change_reason varchar(200); changed_at timestamp; "
    "changed_by varchar(100); session_id varchar(100); ip_address inet; notes text"))
SAT_ORDER_ITEM_DETAILS = Satellite("sat_order_item_details", "link_order_product", _cols(
    "quantity int; unit_price decimal(10,2); total_price decimal(10,2); product_name_snapshot varchar(200); "
    "product_category_snapshot varchar(100); product_brand_snapshot varchar(100)"))
SAT_WAREHOUSE_DETAILS = Satellite("sat_warehouse_details", "hub_warehouse", _cols(
    "warehouse_name varchar(200); warehouse_type varchar(50); country varchar(100); region varchar(100); "
    "city varchar(100); street_address varchar(200); postal_code varchar(20); is_active boolean; "
    "max_capacity_cubic_meters decimal(10,2); operating_hours varchar(100); contact_phone varchar(20); "
    "manager_name varchar(100)"))
SAT_PICKUP_POINT_DETAILS = Satellite("sat_pickup_point_details", "hub_pickup_point", _cols(
    "pickup_point_name varchar(200); pickup_point_type varchar(50); country varchar(100); region varchar(100); "
    "city varchar(100); street_address varchar(200); postal_code varchar(20); is_active boolean; "
    "max_capacity_packages int; operating_hours varchar(100); contact_phone varchar(20); partner_name varchar(100)"))
SAT_SHIPMENT_DETAILS = Satellite("sat_shipment_details", "hub_shipment", _cols(
    "tracking_number varchar(100); status varchar(50); weight_grams int; volume_cubic_cm int; package_count int; "
    "created_date timestamp; dispatched_date timestamp; estimated_delivery_date timestamp; "
    "actual_delivery_date timestamp; delivery_notes text; recipient_name varchar(200); "
    "delivery_signature varchar(100)"))
SAT_SHIPMENT_MOVEMENTS = Satellite("sat_shipment_movements", "hub_shipment", _cols(
    "movement_type varchar(50); location_type varchar(50); location_code varchar(50); movement_datetime timestamp; "
    "operator_name varchar(100); notes text; latitude decimal(10,8); longitude decimal(11,8)"))
SAT_SHIPMENT_STATUS_HISTORY = Satellite("sat_shipment_status_history", "hub_shipment", _cols(
    "old_status varchar(50); new_status varchar(50); change_reason varchar(200); changed_at timestamp; "
    "changed_by varchar(100); location_type varchar(50); location_code varchar(50); notes text; "
    "customer_notified boolean"))

_USER_KEY = Column("user_external_id", UUID)
_ADDRESS_KEY = Column("address_external_id", UUID)
_ORDER_KEY = Column("order_external_id", UUID)
_SHIPMENT_KEY = Column("shipment_external_id", UUID)
_SKU = Column("product_sku", "varchar(100)")

TABLES = (
    SourceTable("user_service.public.users", "hub_user", ("user_external_id",), SAT_USER_DETAILS,
                key_types=(_USER_KEY,)),
    SourceTable("user_service.public.user_status_history", "hub_user", ("user_external_id",),
                SAT_USER_STATUS_HISTORY, key_types=(_USER_KEY,)),
    SourceTable("user_service.public.user_addresses", "hub_address", ("address_external_id",), SAT_ADDRESS_DETAILS,
                (LINK_USER_ADDRESS,), key_types=(_ADDRESS_KEY, _USER_KEY)),
    SourceTable("order_service.public.products", "hub_product", ("product_sku",), SAT_PRODUCT_DETAILS,
                key_types=(_SKU,)),
    SourceTable("order_service.public.orders", "hub_order", ("order_external_id",), SAT_ORDER_DETAILS,
                (LINK_ORDER_USER, LINK_ORDER_ADDRESS),
                key_types=(_ORDER_KEY, _USER_KEY, Column("delivery_address_external_id", UUID))),
    SourceTable("order_service.public.order_status_history", "hub_order", ("order_external_id",),
                SAT_ORDER_STATUS_HISTORY, key_types=(_ORDER_KEY,)),
    SourceTable("order_service.public.order_items", "link_order_product", ("order_external_id", "product_sku"),
                SAT_ORDER_ITEM_DETAILS, (LINK_ORDER_PRODUCT,), key_types=(_ORDER_KEY, _SKU)),
    SourceTable("logistics_service.public.warehouses", "hub_warehouse", ("warehouse_code",), SAT_WAREHOUSE_DETAILS,
                key_types=(Column("warehouse_code", "varchar(50)"),)),
    SourceTable("logistics_service.public.pickup_points", "hub_pickup_point", ("pickup_point_code",),
                SAT_PICKUP_POINT_DETAILS, key_types=(Column("pickup_point_code", "varchar(50)"),)),
    SourceTable("logistics_service.public.shipments", "hub_shipment", ("shipment_external_id",),
                SAT_SHIPMENT_DETAILS, (LINK_SHIPMENT_ORDER, LINK_SHIPMENT_WAREHOUSE, LINK_SHIPMENT_PICKUP_POINT),
                key_types=(_SHIPMENT_KEY, _ORDER_KEY, Column("origin_warehouse_code", "varchar(50)"),
                           Column("destination_pickup_point_code", "varchar(50)"),
                           Column("destination_address_external_id", UUID))),
    SourceTable("logistics_service.public.shipment_movements", "hub_shipment", ("shipment_external_id",),
                SAT_SHIPMENT_MOVEMENTS, key_types=(_SHIPMENT_KEY,)),
    SourceTable("logistics_service.public.shipment_status_history", "hub_shipment", ("shipment_external_id",),
                SAT_SHIPMENT_STATUS_HISTORY, key_types=(_SHIPMENT_KEY,)),
)

RETAIL_MODEL = VaultModel(HUBS, LINKS, TABLES, SOURCE_CODES)

#: Exported copies of source tables, with the topics that carry these tables' changes.
EXPORT_TOPICS = {
    "app_users": "user_service.public.users",
    "user_addresses": "user_service.public.user_addresses",
    "products": "order_service.public.products",
    "shop_orders": "order_service.public.orders",
    "order_lines": "order_service.public.order_items",
    "shipments": "logistics_service.public.shipments",
    "shipment_movements": "logistics_service.public.shipment_movements",
    "warehouses": "logistics_service.public.warehouses",
    "pickup_points": "logistics_service.public.pickup_points",
}
