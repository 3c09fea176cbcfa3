-- Special offers renamed and tagged with their origin.
SELECT "SpecialOfferID" AS special_offer_id, "Description" AS description, "DiscountPct" AS discount_pct,
       "Type" AS type, "Category" AS category, "StartDate" AS start_date, "EndDate" AS end_date,
       "MinQty" AS min_qty, "MaxQty" AS max_qty, "ModifiedDate" AS modified_date,
       'adventure_works' AS source_name, 'sales' AS source_departament
FROM special_offer
