"""Product and provider reports: price ranges, indicators, rankings, contacts and directories."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.functions.text import WHITE_SPACE, country_key, first_available, full_name, replace_all_ci, replace_first_ci
from salesops.operators.ranking import nth_group, top_k
from salesops.plans.common import inputs, lines
from salesops.session import output_root
from salesops.sources.sinks import publish_named

GOODS_COLUMNS = ["product_id", "product_name", "provider_id", "unit_price", "package", "is_discontinued"]
PROVIDER_COLUMNS = ["provider_id", "company_name", "contact_name", "city", "country", "phone"]


def products_in_price_range(spark: SparkSession, data_dir: str, lo: str = "10.00", hi: str = "20.00") -> DataFrame:
    """Products whose list price lies within an inclusive range (pushed into the scan)."""
    (goods,) = inputs(spark, data_dir, "goods")
    return goods.filter(F.col("unit_price").between(Decimal(lo), Decimal(hi))).select(*GOODS_COLUMNS)


PRODUCTS_IN_PRICE_RANGE_SQL = "SELECT * FROM goods WHERE unit_price BETWEEN 10.00 AND 20.00"


def price_range(providers: DataFrame, goods: DataFrame) -> DataFrame:
    """Providers having products, with the lowest and highest list price (aggregated before the join)."""
    prices = goods.groupBy("provider_id").agg(F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"))
    return providers.join(prices, "provider_id").select(*PROVIDER_COLUMNS, "min_price", "max_price")


def provider_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's details with the lowest and highest list price among its products."""
    providers, goods = inputs(spark, data_dir, "providers", "goods")
    return price_range(providers, goods)



def providers_narrow_price_spread(spark: SparkSession, data_dir: str, spread: str = "30.00") -> DataFrame:
    """Providers whose products' list prices span at most ``spread``."""
    providers, goods = inputs(spark, data_dir, "providers", "goods")
    return price_range(providers, goods).filter(F.col("max_price") - F.col("min_price") <= Decimal(spread))



def distinct_product_name_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct product names, compared as stored."""
    (goods,) = inputs(spark, data_dir, "goods")
    return goods.agg(F.count_distinct("product_name").alias("name_count"))


DISTINCT_PRODUCT_NAME_COUNT_SQL = "SELECT CAST(COUNT(DISTINCT product_name) AS BIGINT) AS name_count FROM goods"

# Country groups of the provider indicators, in output order.
INDICATOR_COUNTRIES = ["usa", "uk", "france", "germany"]


def country_groups(providers: DataFrame) -> DataFrame:
    """Each provider with its country group: one of the indicator countries, else 'others'."""
    key = country_key("country")
    group = F.when(key.isin(INDICATOR_COUNTRIES), key).otherwise(F.lit("others"))
    return providers.select("provider_id", "company_name", group.alias("country_group"))


def indicators(groups: DataFrame) -> DataFrame:
    cols = INDICATOR_COUNTRIES + ["others"]
    return groups.groupBy("company_name").agg(
        *[F.count_if(F.col("country_group") == g).alias(g) for g in cols])


def provider_country_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company name, its providers counted in the USA, UK, France, Germany or elsewhere."""
    (providers,) = inputs(spark, data_dir, "providers")
    groups = publish_named(country_groups(providers), output_root(spark), "provider_country_groups")
    return indicators(groups)


PROVIDER_COUNTRY_INDICATORS_SQL = """
WITH g AS (SELECT company_name, CASE WHEN lower(trim(country)) IN ('usa', 'uk', 'france', 'germany')
                                     THEN lower(trim(country)) ELSE 'others' END AS grp FROM providers)
SELECT company_name,
       CAST(COUNT(*) FILTER (WHERE grp = 'usa') AS BIGINT) AS usa,
       CAST(COUNT(*) FILTER (WHERE grp = 'uk') AS BIGINT) AS uk,
       CAST(COUNT(*) FILTER (WHERE grp = 'france') AS BIGINT) AS france,
       CAST(COUNT(*) FILTER (WHERE grp = 'germany') AS BIGINT) AS germany,
       CAST(COUNT(*) FILTER (WHERE grp = 'others') AS BIGINT) AS others
FROM g GROUP BY company_name
"""


def compare_countries(providers: DataFrame, goods: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct product names supplied from two countries, and which supplies more, in one aggregation."""
    located = goods.join(providers.select("provider_id", country_key("country").alias("ck")), "provider_id")
    counts = located.agg(F.count_distinct(F.when(F.col("ck") == a, F.col("product_name"))).alias("names_a"),
                         F.count_distinct(F.when(F.col("ck") == b, F.col("product_name"))).alias("names_b"))
    more = (F.when(F.col("names_a") > F.col("names_b"), F.lit(a))
             .when(F.col("names_b") > F.col("names_a"), F.lit(b)).otherwise(F.lit("equal")))
    return counts.select(F.lit(a).alias("country_a"), F.lit(b).alias("country_b"), "names_a", "names_b", more.alias("more"))


def country_product_name_comparison(spark: SparkSession, data_dir: str, country_a: str = "usa",
                                    country_b: str = "germany") -> DataFrame:
    """Compare how many distinct product names providers of two countries supply."""
    providers, goods = inputs(spark, data_dir, "providers", "goods")
    return compare_countries(providers, goods, country_a, country_b)


COUNTRY_PRODUCT_NAME_COMPARISON_SQL = """
WITH c AS (SELECT CAST(COUNT(DISTINCT CASE WHEN lower(trim(p.country)) = 'usa' THEN g.product_name END) AS BIGINT) AS a,
                  CAST(COUNT(DISTINCT CASE WHEN lower(trim(p.country)) = 'germany' THEN g.product_name END) AS BIGINT) AS b
           FROM goods g JOIN providers p ON p.provider_id = g.provider_id)
SELECT 'usa' AS country_a, 'germany' AS country_b, a AS names_a, b AS names_b,
       CASE WHEN a > b THEN 'usa' WHEN b > a THEN 'germany' ELSE 'equal' END AS more FROM c
"""


def top_providers_by_product_count(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The four provider ids with the most products (ties by id)."""
    (goods,) = inputs(spark, data_dir, "goods")
    counts = goods.filter(F.col("provider_id").isNotNull()).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("product_count"))
    return top_k(counts, [F.col("product_count").desc(), F.col("provider_id").asc()], k) \
        .select("position", "provider_id", "product_count")


TOP_PROVIDERS_BY_PRODUCT_COUNT_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_count DESC, provider_id) AS INTEGER) AS position, provider_id, product_count
FROM (SELECT provider_id, CAST(COUNT(*) AS BIGINT) AS product_count FROM goods WHERE provider_id IS NOT NULL
      GROUP BY provider_id) ORDER BY product_count DESC, provider_id LIMIT 4
"""


def fourth_provider_products(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Products of the provider ranked fourth by number of products (no rows with fewer providers)."""
    (goods,) = inputs(spark, data_dir, "goods")
    chosen = nth_group(goods, "provider_id", n).select("provider_id")
    return goods.join(F.broadcast(chosen), "provider_id", "left_semi").select(*GOODS_COLUMNS)


FOURTH_PROVIDER_PRODUCTS_SQL = """
SELECT * FROM goods WHERE provider_id = (
  SELECT provider_id FROM goods WHERE provider_id IS NOT NULL GROUP BY provider_id
  ORDER BY COUNT(*) DESC, provider_id LIMIT 1 OFFSET 3)
"""


def above_all_averages(goods: DataFrame, providers: DataFrame, country: str, reference_provider: int) -> DataFrame:
    """``unit_price > ALL (average price of the reference provider)`` with SQL's empty and NULL rules.

    The average set is empty when the provider has no products, and holds NULL
    when all its prices are NULL. The comparison is exact: price x count > sum.
    """
    ref = goods.filter(F.col("provider_id") == reference_provider).agg(
        F.count(F.lit(1)).alias("rows"), F.count("unit_price").alias("priced"), F.sum("unit_price").alias("total"))
    rows, priced, total = (ref.select(c).scalar() for c in ("rows", "priced", "total"))
    candidates = goods.join(providers.filter(country_key("country") == country).select("provider_id"), "provider_id",
                            "left_semi")
    keep = (rows == 0) | ((priced > 0) & (F.col("unit_price") * priced > total))
    return candidates.filter(F.coalesce(keep, F.lit(False))).select(*GOODS_COLUMNS)


def products_above_provider_average(spark: SparkSession, data_dir: str, country: str = "germany",
                                    reference_provider: int = 3) -> DataFrame:
    """Products of one country's providers priced above every value in one provider's average price set."""
    goods, providers = inputs(spark, data_dir, "goods", "providers")
    return above_all_averages(goods, providers, country, reference_provider)


PRODUCTS_ABOVE_PROVIDER_AVERAGE_SQL = """
WITH r AS (SELECT COUNT(*) AS n, COUNT(unit_price) AS priced, SUM(unit_price) AS total FROM goods WHERE provider_id = 3)
SELECT g.* FROM goods g, r
WHERE g.provider_id IN (SELECT provider_id FROM providers WHERE lower(trim(country)) = 'germany')
  AND (r.n = 0 OR (r.priced > 0 AND g.unit_price * r.priced > r.total))
"""


def contact_channel(providers: DataFrame) -> DataFrame:
    info, kind = first_available("fax", "phone", "Fax", "Phone")
    return providers.select("provider_id", "company_name", "contact_name", "country",
                            info.alias("contact_info"), kind.alias("contact_type"))


def provider_contact_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's preferred contact: the fax if present, else the phone, and which it is."""
    (providers,) = inputs(spark, data_dir, "providers")
    return contact_channel(providers)


PROVIDER_CONTACT_CHANNEL_SQL = """
SELECT provider_id, company_name, contact_name, country, COALESCE(fax, phone) AS contact_info,
       CASE WHEN fax IS NOT NULL THEN 'Fax' ELSE 'Phone' END AS contact_type FROM providers
"""


def word_replace(goods: DataFrame, word: str = "bags", replacement: str = "túi", match: str = "bag") -> DataFrame:
    """Packages containing ``match`` (any case) with every / only the first ``word`` replaced."""
    every = replace_all_ci("package", word, replacement)
    first = replace_first_ci("package", word, replacement)
    return goods.filter(F.col("package").rlike(f"(?i){match}")).select(
        "product_id", "product_name", "unit_price", "package", every.alias("new_package"), first.alias("first_replaced"))


def package_word_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold in bags with 'bags' rewritten as 'túi': every occurrence, and only the first."""
    (goods,) = inputs(spark, data_dir, "goods")
    return word_replace(goods)


PACKAGE_WORD_REPLACE_SQL = """
SELECT product_id, product_name, unit_price, package, regexp_replace(package, 'bags', 'túi', 'gi') AS new_package,
       regexp_replace(package, 'bags', 'túi', 'i') AS first_replaced
FROM goods WHERE regexp_matches(package, 'bag', 'i')
"""


def directory(providers: DataFrame) -> DataFrame:
    """One sentence per normalised country listing its providers by ascending id."""
    entry = F.concat(F.col("company_name"), F.lit("(ID:"), F.col("provider_id").cast("string"), F.lit(") ; "))
    listed = (providers.filter(F.col("country").isNotNull())
              .select(country_key("country").alias("country_key"), "provider_id", entry.alias("entry"))
              .groupBy("country_key")
              .agg(F.expr("listagg(entry, '') WITHIN GROUP (ORDER BY provider_id)").alias("entries")))
    return listed.select("country_key", F.concat(F.lit("Companies in "), F.col("country_key"), F.lit(" are: "),
                                                 F.col("entries")).alias("directory"))


def provider_directory_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sentence per country listing its providers with their ids."""
    (providers,) = inputs(spark, data_dir, "providers")
    return directory(providers)


PROVIDER_DIRECTORY_BY_COUNTRY_SQL = """
SELECT lower(trim(country)) AS country_key,
       'Companies in ' || lower(trim(country)) || ' are: ' ||
       string_agg(company_name || '(ID:' || CAST(provider_id AS VARCHAR) || ') ; ', '' ORDER BY provider_id) AS directory
FROM providers WHERE country IS NOT NULL GROUP BY lower(trim(country))
"""


def provider_contacts_of_lines(order_lines: DataFrame, goods: DataFrame, providers: DataFrame) -> DataFrame:
    info, kind = first_available("fax", "phone", "Fax", "Phone")
    sourced = goods.select("product_id", "product_name", F.col("unit_price").alias("list_price"), "provider_id") \
        .join(providers.select("provider_id", info.alias("contact_info"), kind.alias("contact_type")), "provider_id")
    return lines(order_lines, "order_id", "product_id", "quantity").join(sourced, "product_id").select(
        "line_id", "order_id", "product_id", "product_name", F.col("list_price").alias("unit_price"), "quantity",
        "contact_info", "contact_type")


def line_provider_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its product and the providing company's preferred contact."""
    order_lines, goods, providers = inputs(spark, data_dir, "order_lines", "goods", "providers")
    return provider_contacts_of_lines(order_lines, goods, providers)


LINE_PROVIDER_CONTACT_SQL = """
SELECT l.line_id, l.order_id, l.product_id, g.product_name, g.unit_price, l.quantity,
       COALESCE(p.fax, p.phone) AS contact_info, CASE WHEN p.fax IS NOT NULL THEN 'Fax' ELSE 'Phone' END AS contact_type
FROM (SELECT DISTINCT * FROM order_lines) l JOIN goods g ON g.product_id = l.product_id
JOIN providers p ON p.provider_id = g.provider_id
"""


def purchases_filtered(buyers, orders, order_lines, goods, providers, package_word: str, lo: Decimal, hi: Decimal,
                       excluded_provider: int) -> DataFrame:
    """The five-table chain, starting from the selective product filter."""
    chosen = goods.filter(F.contains(F.lower("package"), F.lit(package_word)) & F.col("unit_price").between(lo, hi)
                          & (F.col("provider_id") != excluded_provider))
    # narrowed to the chosen products first, so that few lines are shuffled to drop copies
    wanted = order_lines.join(chosen.select("product_id"), "product_id", "left_semi")
    chain = (lines(wanted, "order_id", "product_id")
             .join(chosen.select("product_id", "product_name", "unit_price", "provider_id", "package"), "product_id")
             .join(providers.select("provider_id", "company_name"), "provider_id")
             .join(orders.select("order_id", "buyer_id"), "order_id")
             .join(buyers.select("buyer_id", "first_name", "last_name"), "buyer_id"))
    return chain.select("line_id", "buyer_id", full_name().alias("full_name"), "product_id", "product_name",
                        "unit_price", "provider_id", "company_name", "package")


def buyer_purchases_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines of bottled products priced 15-20, excluding provider 16, with buyer and provider."""
    tables = inputs(spark, data_dir, "buyers", "purchase_orders", "order_lines", "goods", "providers")
    return purchases_filtered(*tables, "bottles", Decimal("15.00"), Decimal("20.00"), 16)


BUYER_PURCHASES_FILTERED_SQL = """
SELECT l.line_id, b.buyer_id, b.first_name || ' ' || b.last_name AS full_name, g.product_id, g.product_name,
       g.unit_price, p.provider_id, p.company_name, g.package
FROM buyers b JOIN purchase_orders o ON o.buyer_id = b.buyer_id
JOIN (SELECT DISTINCT * FROM order_lines) l ON l.order_id = o.order_id
JOIN goods g ON g.product_id = l.product_id JOIN providers p ON p.provider_id = g.provider_id
WHERE contains(lower(g.package), 'bottles') AND g.unit_price BETWEEN 15.00 AND 20.00 AND g.provider_id <> 16
"""


def located(df: DataFrame, id_col: str) -> DataFrame:
    return df.select(id_col, country_key("country").alias("country"), country_key("city").alias("city")) \
        .filter(F.col("country").isNotNull() & F.col("city").isNotNull())


def buyer_provider_same_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """(buyer, provider) pairs located in the same normalised country and city (equi-join on both)."""
    buyers, providers = inputs(spark, data_dir, "buyers", "providers")
    return located(buyers, "buyer_id").join(located(providers, "provider_id"), ["country", "city"]) \
        .select("buyer_id", "provider_id", "country", "city")


BUYER_PROVIDER_SAME_CITY_SQL = """
SELECT b.buyer_id, p.provider_id, lower(trim(b.country)) AS country, lower(trim(b.city)) AS city
FROM buyers b JOIN providers p ON lower(trim(b.country)) = lower(trim(p.country)) AND lower(trim(b.city)) = lower(trim(p.city))
"""


def cities_with_buyers_and_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised (country, city) locations where both buyers and providers sit (set intersection)."""
    buyers, providers = inputs(spark, data_dir, "buyers", "providers")
    return located(buyers, "buyer_id").select("country", "city").intersect(
        located(providers, "provider_id").select("country", "city"))


CITIES_WITH_BUYERS_AND_PROVIDERS_SQL = """
SELECT lower(trim(country)) AS country, lower(trim(city)) AS city FROM buyers WHERE country IS NOT NULL AND city IS NOT NULL
INTERSECT
SELECT lower(trim(country)), lower(trim(city)) FROM providers WHERE country IS NOT NULL AND city IS NOT NULL
"""


# What a unit of a package's contents measures, and how many billionths of a gram or millilitre it holds.
UNITS = {"g": ("kg", 1_000_000_000), "kg": ("kg", 1_000_000_000_000), "oz": ("kg", 28_349_523_125), "ml": ("litre", 1_000_000_000)}
CONTENTS = "(?i)^([0-9]{1,6})(?: - ([0-9]{1,6}))? (g|kg|oz|ml)(?: |$)"


def prices_per_measure(goods: DataFrame) -> DataFrame:
    """Price per kilogram or litre of every product whose package begins with its contents, such as '12 - 250 g pkgs.'.

    ``lowest_price`` is the lowest among equally named products of the same measure. Prices are exact before they
    are rounded to cents, halves away from zero.
    """
    def part(number: int) -> Column:
        return F.regexp_extract(F.btrim("package", F.lit(WHITE_SPACE)), CONTENTS, number)

    whole = "decimal(38,0)"
    unit = F.lower(part(3))
    packs = F.when(part(2) == "", F.lit(1)).otherwise(F.try_to_number(part(2), F.lit("999999"))).cast("bigint")
    stated = goods.where(F.col("unit_price").isNotNull() & (unit != "")).select(
        "product_id", "provider_id", country_key("product_name").alias("name"),
        F.create_map(*[F.lit(x) for u, (m, _) in UNITS.items() for x in (u, m)])[unit].alias("measure"),
        (F.try_to_number(part(1), F.lit("999999")).cast("bigint") * packs).alias("amount"),
        F.create_map(*[F.lit(x) for u, (_, size) in UNITS.items() for x in (u, size)])[unit].alias("size"),
        (F.abs("unit_price") * 100).cast(whole).alias("cents"), F.signum("unit_price").cast("int").alias("sign"))
    # a price in cents for 1000 g is cents * 10^12 / (amount * size); adding half the divisor rounds it
    divisor = F.col("amount").cast(whole) * F.col("size")
    priced = (stated.where("amount > 0").withColumn("divisor", divisor.cast(whole))
              .withColumn("per_measure", F.expr("(2000000000000 * cents + divisor) div (2 * divisor)"))
              .withColumn("price", (F.col("per_measure") * F.col("sign") * F.lit(Decimal("0.01"))).cast("decimal(20,2)")))
    lowest = priced.groupBy("measure", "name").agg(F.min("price").alias("lowest_price"))
    return priced.join(lowest, ["measure", "name"]).select("product_id", "provider_id", "measure", "price", "lowest_price")


def goods_price_per_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what equally named products cost per kilogram or litre, worked out from the package text."""
    return prices_per_measure(*inputs(spark, data_dir, "goods"))


GOODS_PRICE_PER_MEASURE_SQL = """
WITH p AS (SELECT *, regexp_extract(lower(trim(package)), '^([0-9]{1,6})(?: - ([0-9]{1,6}))? (g|kg|oz|ml)(?: |$)', ['n', 'm', 'unit']) AS c
           FROM goods WHERE unit_price IS NOT NULL),
q AS (SELECT *, CAST(c.n AS HUGEINT) * CAST(CASE WHEN c.m = '' THEN '1' ELSE c.m END AS HUGEINT)
                * CASE c.unit WHEN 'kg' THEN 1000000000000 WHEN 'oz' THEN 28349523125 ELSE 1000000000 END AS held
      FROM p WHERE c.unit <> ''),
r AS (SELECT product_id, provider_id, CASE c.unit WHEN 'ml' THEN 'litre' ELSE 'kg' END AS measure, lower(trim(product_name)) AS name,
             CAST(sign(unit_price) * ((2000000000000 * CAST(abs(unit_price) * 100 AS HUGEINT) + held) // (2 * held)) AS DECIMAL(20,0)) AS cents
      FROM q WHERE held > 0)
SELECT product_id, provider_id, measure, CAST(cents * 0.01 AS DECIMAL(20,2)) AS price,
       CAST(MIN(cents) OVER (PARTITION BY measure, name) * 0.01 AS DECIMAL(20,2)) AS lowest_price FROM r
"""
