"""SQL text fragments shared by the equivalent SQL queries (plain ANSI-style SQL,
run by DuckDB in the tests) that restate what each Spark query returns."""


def half_up_hundredths(num: str, den: str) -> str:
    """round_half_up(num / den * 100) as an integer (HUGEINT), null when den is 0."""
    h = f"CAST(({num}) * 100 AS HUGEINT)"
    n = f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
            f"ELSE sign({h}) * ((2 * abs({h}) + {n}) // (2 * {n})) END)")


def mean_double(num: str, den: str) -> str:
    """Half-up 2-place mean as DOUBLE."""
    return f"(CAST({half_up_hundredths(num, den)} AS DOUBLE) / 100)"


def mean_decimal(num: str, den: str) -> str:
    """Half-up 2-place mean as DECIMAL(38,2)."""
    return f"CAST(CAST({half_up_hundredths(num, den)} AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))"


def tier(metric: str, high, medium) -> str:
    return (f"CASE WHEN {metric} >= {high} THEN 'High Performer' "
            f"WHEN {metric} >= {medium} THEN 'Medium Performer' ELSE 'Low Performer' END")


def action(category: str) -> str:
    return (f"CASE {category} WHEN 'High Performer' THEN 'Increase inventory and marketing' "
            f"WHEN 'Medium Performer' THEN 'Hold stock levels and monitor' "
            f"WHEN 'Low Performer' THEN 'Review pricing or discontinue' END")


def stats_select(source: str, product: str = "product", quantity: str = "quantity",
                 revenue: str = "revenue") -> str:
    """Per-product statistics over the rows of `source` (a table or subquery)."""
    return (f"SELECT {product} AS product, "
            f"CAST(SUM({revenue}) AS DECIMAL(28,2)) AS total_revenue, "
            f"CAST(SUM({quantity}) AS BIGINT) AS total_quantity, "
            f"COUNT(*) AS transaction_count, "
            f"{mean_double(f'SUM({quantity})', f'COUNT({quantity})')} AS avg_quantity "
            f"FROM {source} GROUP BY {product}")
