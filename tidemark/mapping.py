"""The mapping of the ``sales`` source schema into staging.

Per source table: its name in the source database, the merge key (in staging names), the staging table name
and the kept source columns with their staging names, in staging order.
Source tables are named as the source folder or database exposes them; the
customer table is read as ``sales_customer`` and staged as ``customer``.
"""

from __future__ import annotations

from tidemark.spec import PipelineSpec

# Source → staging mapping of the sales schema: 19 tables, keys and columns
# in the order they are staged.
SALES_MAPPING: dict = {
    "schema": "sales",
    "source_name": "adventure_works",
    "tables": {
        "country_region_currency": {
            "database_name": "CountryRegionCurrency",
            "primary_key": ["country_region_code", "currency_code"],
            "stg_name": "country_region_currency",
            "stg_columns": {
                "CountryRegionCode": "country_region_code",
                "CurrencyCode": "currency_code",
                "ModifiedDate": "modified_date",
            },
        },
        "credit_card": {
            "database_name": "CreditCard",
            "primary_key": ["credit_card_id"],
            "stg_name": "credit_card",
            "stg_columns": {
                "CreditCardID": "credit_card_id",
                "CardType": "card_type",
                "CardNumber": "card_number",
                "ExpMonth": "exp_month",
                "ExpYear": "exp_year",
                "ModifiedDate": "modified_date",
            },
        },
        "currency": {
            "database_name": "Currency",
            "primary_key": ["currency_code"],
            "stg_name": "currency",
            "stg_columns": {
                "CurrencyCode": "currency_code",
                "Name": "name",
                "ModifiedDate": "modified_date",
            },
        },
        "currency_rate": {
            "database_name": "CurrencyRate",
            "primary_key": ["currency_rate_id"],
            "stg_name": "currency_rate",
            "stg_columns": {
                "CurrencyRateID": "currency_rate_id",
                "CurrencyRateDate": "currency_rate_date",
                "FromCurrencyCode": "from_currency_code",
                "ToCurrencyCode": "to_currency_code",
                "AverageRate": "average_rate",
                "EndOfDayRate": "end_of_day_rate",
                "ModifiedDate": "modified_date",
            },
        },
        "sales_customer": {
            "database_name": "Customer",
            "primary_key": ["customer_id"],
            "stg_name": "customer",
            "stg_columns": {
                "CustomerID": "customer_id",
                "PersonID": "person_id",
                "StoreID": "store_id",
                "TerritoryID": "territory_id",
                "AccountNumber": "account_number",
                "ModifiedDate": "modified_date",
            },
        },
        "person_credit_card": {
            "database_name": "PersonCreditCard",
            "primary_key": ["business_entity_id"],
            "stg_name": "person_credit_card",
            "stg_columns": {
                "BusinessEntityID": "business_entity_id",
                "CreditCardID": "credit_card_id",
                "ModifiedDate": "modified_date",
            },
        },
        "sales_order_detail": {
            "database_name": "SalesOrderDetail",
            "primary_key": ["sales_order_id", "sales_order_detail_id"],
            "stg_name": "sales_order_detail",
            "stg_columns": {
                "SalesOrderID": "sales_order_id",
                "SalesOrderDetailID": "sales_order_detail_id",
                "CarrierTrackingNumber": "carrier_tracking_number",
                "OrderQty": "order_qty",
                "ProductID": "product_id",
                "SpecialOfferID": "special_offer_id",
                "UnitPrice": "unit_price",
                "UnitPriceDiscount": "unit_price_discount",
                "LineTotal": "line_total",
                "ModifiedDate": "modified_date",
            },
        },
        "sales_order_header": {
            "database_name": "SalesOrderHeader",
            "primary_key": ["sales_order_id"],
            "stg_name": "sales_order_header",
            "stg_columns": {
                "SalesOrderID": "sales_order_id",
                "RevisionNumber": "revision_number",
                "OrderDate": "order_date",
                "DueDate": "due_date",
                "ShipDate": "ship_date",
                "Status": "status",
                "OnlineOrderFlag": "online_order_flag",
                "SalesOrderNumber": "sales_order_number",
                "PurchaseOrderNumber": "purchase_order_number",
                "AccountNumber": "account_number",
                "CustomerID": "customer_id",
                "SalesPersonID": "sales_person_id",
                "TerritoryID": "territory_id",
                "BillToAddressID": "bill_to_address_id",
                "ShipToAddressID": "ship_to_address_id",
                "ShipMethodID": "ship_method_id",
                "CreditCardID": "credit_card_id",
                "CreditCardApprovalCode": "credit_card_approval_code",
                "SubTotal": "sub_total",
                "TaxAmt": "tax_amt",
                "Freight": "freight",
                "TotalDue": "total_due",
                "ModifiedDate": "modified_date",
            },
        },
        "sales_order_header_sales_reason": {
            "database_name": "SalesOrderHeaderSalesReason",
            "primary_key": ["sales_order_id", "sales_reason_id"],
            "stg_name": "sales_order_header_sales_reason",
            "stg_columns": {
                "SalesOrderID": "sales_order_id",
                "SalesReasonID": "sales_reason_id",
                "ModifiedDate": "modified_date",
            },
        },
        "sales_person": {
            "database_name": "SalesPerson",
            "primary_key": ["business_entity_id"],
            "stg_name": "sales_person",
            "stg_columns": {
                "BusinessEntityID": "business_entity_id",
                "TerritoryID": "territory_id",
                "SalesQuota": "sales_quota",
                "Bonus": "bonus",
                "CommissionPct": "commission_pct",
                "SalesYTD": "sales_ytd",
                "SalesLastYear": "sales_last_year",
                "ModifiedDate": "modified_date",
            },
        },
        "sales_person_quota_history": {
            "database_name": "SalesPersonQuotaHistory",
            "primary_key": ["business_entity_id", "quota_date"],
            "stg_name": "sales_person_quota_history",
            "stg_columns": {
                "BusinessEntityID": "business_entity_id",
                "QuotaDate": "quota_date",
                "SalesQuota": "sales_quota",
                "ModifiedDate": "modified_date",
            },
        },
        "sales_reason": {
            "database_name": "SalesReason",
            "primary_key": ["sales_reason_id"],
            "stg_name": "sales_reason",
            "stg_columns": {
                "SalesReasonID": "sales_reason_id",
                "Name": "name",
                "ReasonType": "reason_type",
                "ModifiedDate": "modified_date",
            },
        },
        "sales_tax_rate": {
            "database_name": "SalesTaxRate",
            "primary_key": ["sales_tax_rate_id"],
            "stg_name": "sales_tax_rate",
            "stg_columns": {
                "SalesTaxRateID": "sales_tax_rate_id",
                "StateProvinceID": "state_province_id",
                "TaxType": "tax_type",
                "TaxRate": "tax_rate",
                "Name": "name",
                "ModifiedDate": "modified_date",
            },
        },
        "sales_territory": {
            "database_name": "SalesTerritory",
            "primary_key": ["territory_id"],
            "stg_name": "sales_territory",
            "stg_columns": {
                "TerritoryID": "territory_id",
                "Name": "name",
                "CountryRegionCode": "country_region_code",
                "Group": "group",
                "SalesYTD": "sales_ytd",
                "SalesLastYear": "sales_last_year",
                "CostYTD": "cost_ytd",
                "CostLastYear": "cost_last_year",
                "ModifiedDate": "modified_date",
            },
        },
        "sales_territory_history": {
            "database_name": "SalesTerritoryHistory",
            "primary_key": ["business_entity_id", "territory_id"],
            "stg_name": "sales_territory_history",
            "stg_columns": {
                "BusinessEntityID": "business_entity_id",
                "TerritoryID": "territory_id",
                "StartDate": "start_date",
                "EndDate": "end_date",
                "ModifiedDate": "modified_date",
            },
        },
        "shopping_cart_item": {
            "database_name": "ShoppingCartItem",
            "primary_key": ["shopping_cart_item_id", "shopping_cart_id", "date_created", "modified_date"],
            "stg_name": "shopping_cart_item",
            "stg_columns": {
                "ShoppingCartItemID": "shopping_cart_item_id",
                "ShoppingCartID": "shopping_cart_id",
                "Quantity": "quantity",
                "ProductID": "product_id",
                "DateCreated": "date_created",
                "ModifiedDate": "modified_date",
            },
        },
        "special_offer": {
            "database_name": "SpecialOffer",
            "primary_key": ["special_offer_id"],
            "stg_name": "special_offer",
            "stg_columns": {
                "SpecialOfferID": "special_offer_id",
                "Description": "description",
                "DiscountPct": "discount_pct",
                "Type": "type",
                "Category": "category",
                "StartDate": "start_date",
                "EndDate": "end_date",
                "MinQty": "min_qty",
                "MaxQty": "max_qty",
                "ModifiedDate": "modified_date",
            },
        },
        "special_offer_product": {
            "database_name": "SpecialOfferProduct",
            "primary_key": ["special_offer_id", "product_id", "modified_date"],
            "stg_name": "special_offer_product",
            "stg_columns": {
                "SpecialOfferID": "special_offer_id",
                "ProductID": "product_id",
                "ModifiedDate": "modified_date",
            },
        },
        "store": {
            "database_name": "Store",
            "primary_key": ["business_entity_id"],
            "stg_name": "store",
            "stg_columns": {
                "BusinessEntityID": "business_entity_id",
                "Name": "name",
                "SalesPersonID": "sales_person_id",
                "Demographics": "demographics",
                "ModifiedDate": "modified_date",
            },
        },
    },
}


def sales_pipeline(dedupe: bool = False) -> PipelineSpec:
    """The sales mapping as a ``PipelineSpec``."""
    spec = PipelineSpec.from_dict(SALES_MAPPING)
    return spec.with_dedupe(dedupe) if dedupe else spec
