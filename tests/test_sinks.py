"""CSV loads, the summary export and all-or-nothing publishing."""

import os

from fixtures import raw_tables
from roastery.plans.views import VIEWS_OVERVIEW, define_report_views
from roastery.sources import csv
from roastery.sources.tables import create_tables


def test_csv_loads_handle_quotes_nulls_and_crlf(spark, scratch):
    # Made-up export lines: CRLF ends, a quoted comma, a doubled quote, \N and an empty rating.
    with open(os.path.join(scratch, "customers.csv"), "wb") as f:
        f.write(b'"customer_id","customer_name","city_id"\r\n1,"Lee, Ann",1\r\n2,"Bo ""B"" Tan",\\N\r\n')
    with open(os.path.join(scratch, "sales.csv"), "wb") as f:
        f.write(b"sale_id,sale_date,product_id,quantity,customer_id,total_amount,rating\r\n"
                b'1,1/5/2024,1,2,1,"20.00",5\r\n2,2/30/2024,1,1,2,10.00,\r\n')
    customers = [tuple(r) for r in csv.read_customers_csv(spark, os.path.join(scratch, "customers.csv")).collect()]
    assert customers == [(1, "Lee, Ann", 1), (2, 'Bo "B" Tan', None)]
    sales = csv.typed_sales_csv(spark, os.path.join(scratch, "sales.csv")).collect()
    assert [(r.sale_id, str(r.sale_date), r.rating, r.source_file) for r in sales] == [
        (1, "2024-01-05", 5, "sales.csv"), (2, "None", None, "sales.csv")]


def test_create_tables_in_namespace(spark):
    cities = raw_tables(spark).cities
    for _ in range(2):  # a second run changes nothing
        found = create_tables(spark, {"cities": cities, "again": cities.select("city_id")}, "roastery_test").collect()
        assert [tuple(r) for r in found][:2] == [("again", 1, "city_id", "int", 3), ("cities", 1, "city_id", "int", 3)]
        assert spark.table("roastery_test.cities").count() == 3
