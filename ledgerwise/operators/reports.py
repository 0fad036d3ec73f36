"""Report tables: the ledger overview, the five export sheets and text profiles.

Positions inside rollup-based reports come from small per-account windows
over aggregated rows.  The two row-level sheets (transaction and savings
detail) number rows with :func:`ledgerwise.operators.ordering.chunked_running`
so a very large account is still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwise.functions.text import money_text, percent_text, progress_tenths
from ledgerwise.operators.ordering import chunked_running, seq_chunk
from ledgerwise.operators.rollups import DEC

# Display names of the ledger kinds and headline figures, as the reports show them.
KIND_INCOME = "Ganho"
KIND_EXPENSE = "Gasto"
KIND_SAVINGS = "Poupança"
SAVINGS_LABEL_PREFIX = "Poupança: "
MISSING_TEXT = "N/A"
TOTAL_METRICS = [("Renda Total", "income"), ("Gastos Totais", "expenses"),
                 ("Poupança/Investimento", "savings"), ("Saldo (Real)", "balance")]
REMAINDER_LABEL = "Outros"


def ledger_overview(sources: DataFrame, categories: DataFrame, goals: DataFrame,
                    as_of: str) -> DataFrame:
    """Signed rows per account: income by source (+), expenses by category (-),
    funded goals (-saved, saved > 0 only), positioned by kind then label.
    Inputs: income_by_source, expenses_by_category, savings_by_goal."""
    rows = (sources.select("account_id", F.lit(1).alias("_k"), F.col("source").alias("label"),
                           F.lit(KIND_INCOME).alias("kind"), F.col("total").alias("amount"))
            .unionByName(categories.select(
                "account_id", F.lit(2).alias("_k"), F.col("category").alias("label"),
                F.lit(KIND_EXPENSE).alias("kind"), (-F.col("total")).alias("amount")))
            .unionByName(goals.filter(F.col("saved") > 0).select(
                "account_id", F.lit(3).alias("_k"),
                F.concat(F.lit(SAVINGS_LABEL_PREFIX), F.col("goal")).alias("label"),
                F.lit(KIND_SAVINGS).alias("kind"), (-F.col("saved")).alias("amount"))))
    w = Window.partitionBy("account_id").orderBy("_k", F.col("label").asc_nulls_last())
    return rows.select("account_id", F.row_number().over(w).cast("int").alias("position"),
                       F.lit(as_of).cast("date").alias("entry_date"), "label", "kind",
                       F.col("amount").cast(DEC).alias("amount"))


def transaction_detail(expenses: DataFrame, income: DataFrame) -> DataFrame:
    """Every income and expense row, signed (expenses negated), numbered per
    account by date (NULL last), then 'Gasto' before 'Ganho', then seq.
    Inputs: clean expense and income ledgers."""
    rows = (expenses.select("account_id", "seq", "entry_date", F.lit(KIND_EXPENSE).alias("kind"),
                            F.col("category").alias("label"), (-F.col("amount")).alias("amount"),
                            "description", F.lit(0).alias("_kind_chunk"))
            .unionByName(income.select("account_id", "seq", "entry_date",
                                       F.lit(KIND_INCOME).alias("kind"),
                                       F.col("source").alias("label"), "amount", "description",
                                       F.lit(1).alias("_kind_chunk"))))
    rows = rows.withColumn("_date_chunk", F.coalesce(F.unix_date("entry_date"),
                                                     F.lit(2147483647))) \
        .withColumn("_seq_chunk", seq_chunk())
    order = [F.col("entry_date").asc_nulls_last(), F.col("kind").desc(), F.col("seq").asc()]
    numbered = chunked_running(rows, ["account_id"], ["_date_chunk", "_kind_chunk", "_seq_chunk"],
                               order, "position")
    return numbered.select(
        "account_id", F.col("position").cast("long").alias("position"), "entry_date", "kind",
        F.coalesce(F.col("label"), F.lit(MISSING_TEXT)).alias("label"),
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        F.coalesce(F.col("description"), F.lit(MISSING_TEXT)).alias("description"))


def savings_detail(savings: DataFrame) -> DataFrame:
    """Every savings row, openings included, numbered per account by seq.
    Input: the clean savings ledger."""
    rows = savings.select("account_id", "seq", "entry_date", "goal", "description", "deposit",
                          "target").withColumn("_seq_chunk", seq_chunk())
    numbered = chunked_running(rows, ["account_id"], ["_seq_chunk"], [F.col("seq")], "position")
    return numbered.select(
        "account_id", F.col("position").cast("long").alias("position"), "entry_date",
        F.coalesce(F.col("goal"), F.lit(MISSING_TEXT)).alias("goal"),
        F.coalesce(F.col("description"), F.lit(MISSING_TEXT)).alias("description"),
        "deposit", "target")


def category_summary(sources: DataFrame, categories: DataFrame) -> DataFrame:
    """Sources ('Ganho') and categories ('Gasto') with unsigned totals; 'Gasto'
    first, then total descending, then label (NULL last)."""
    rows = sources.select("account_id", F.lit(KIND_INCOME).alias("kind"),
                          F.col("source").alias("label"), "total") \
        .unionByName(categories.select("account_id", F.lit(KIND_EXPENSE).alias("kind"),
                                       F.col("category").alias("label"), "total"))
    w = Window.partitionBy("account_id").orderBy(F.col("kind").desc(), F.col("total").desc(),
                                                 F.col("label").asc_nulls_last())
    return rows.select("account_id", F.row_number().over(w).cast("int").alias("position"),
                       "kind", "label", "total")


def goal_summary(progress: DataFrame) -> DataFrame:
    """Goals with saved, target and progress; largest saved first.
    Input: goal_progress."""
    w = Window.partitionBy("account_id").orderBy(F.col("saved").desc(),
                                                 F.col("goal").asc_nulls_last())
    return progress.select("account_id", F.row_number().over(w).cast("int").alias("position"),
                           "goal", "saved", "target", "progress")


def totals_summary(balance: DataFrame) -> DataFrame:
    """Four metric/value rows per account.  Input: account_balance."""
    pairs = ", ".join(f"'{metric}', {col}" for metric, col in TOTAL_METRICS)
    return balance.selectExpr("account_id",
                              f"stack({len(TOTAL_METRICS)}, {pairs}) as (metric, value)") \
        .select("account_id", "metric", F.col("value").cast(DEC).alias("value"))


def display_amounts(progress: DataFrame) -> DataFrame:
    """Currency and percent display text of each goal.  Input: goal_progress."""
    tenths = progress_tenths(F.col("saved"), F.col("target"))
    return progress.select("account_id", "goal_key",
                           money_text("saved").alias("saved_text"),
                           money_text("target").alias("target_text"),
                           percent_text(tenths).alias("progress_text"))


def _lines(df: DataFrame, order_col: str, text, name: str) -> DataFrame:
    """Per account, the concatenation of ``text`` lines in ``order_col`` order."""
    items = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"),
                                                 text.alias("t"))))
    return df.groupBy("account_id").agg(
        F.array_join(F.transform(items, lambda x: x["t"]), "").alias(name))


def ledger_counts(expenses: DataFrame, income: DataFrame) -> DataFrame:
    """Expense and income rows per account, of ledgers or their rollups."""
    exp = expenses.groupBy("account_id").agg(F.count(F.lit(1)).alias("expense_rows"))
    inc = income.groupBy("account_id").agg(F.count(F.lit(1)).alias("income_rows"))
    return exp.join(inc, "account_id", "full").na.fill(0, ["expense_rows", "income_rows"])


def financial_context(balance: DataFrame, top5: DataFrame, recent: DataFrame,
                      risk: DataFrame, ledger_counts: DataFrame) -> DataFrame:
    """One plain-text financial profile per account with income or expense rows.

    Inputs: account_balance or commitment_risk (income, expenses),
    top_expense_categories (k=5), recent_income, commitment_risk and
    per-account row counts (``expense_rows``, ``income_rows``), of which only
    zero or more matters."""
    top_lines = _lines(top5, "rank",
                       F.concat(F.lit("  - "), F.coalesce(F.col("category"), F.lit(MISSING_TEXT)),
                                F.lit(": "), money_text(F.col("total")), F.lit("\n")), "top_lines")
    recent_lines = _lines(recent, "month",
                          F.concat(F.lit("  - "), F.col("month"), F.lit(": "),
                                   money_text(F.col("income")), F.lit("\n")), "recent_lines")
    recent_n = recent.groupBy("account_id").agg(F.count(F.lit(1)).alias("recent_months"))
    base = (ledger_counts.filter((F.col("expense_rows") > 0) | (F.col("income_rows") > 0))
            .join(balance.select("account_id", "income", "expenses"), "account_id", "left")
            .join(risk.select("account_id", "risk"), "account_id", "left")
            .join(top_lines, "account_id", "left")
            .join(recent_lines, "account_id", "left")
            .join(recent_n, "account_id", "left"))
    has_exp = F.col("expense_rows") > 0
    has_inc = F.col("income_rows") > 0
    high = F.col("risk") == "Alto Risco"
    warning = F.when(high, F.lit("\nAVISO DE PERFIL: O usuário possui uma alta taxa de "
                                 "comprometimento da renda (Alto Risco).\n")) \
        .otherwise(F.lit("\nAVISO DE PERFIL: O usuário possui uma baixa taxa de "
                         "comprometimento da renda (Baixo Risco).\n"))
    text = F.concat(
        F.lit("CONTEXTO FINANCEIRO DO USUÁRIO:\n"),
        F.lit("- Renda Mensal Base Atual: "), money_text(F.coalesce(F.col("income"), F.lit(0))),
        F.lit("\n"),
        F.when(has_exp, F.concat(F.lit("- Total de Gastos Acumulados: "),
                                 money_text(F.col("expenses")), F.lit("\n"),
                                 F.lit("- Top 5 Gastos por Categoria:\n"),
                                 F.coalesce(F.col("top_lines"), F.lit("")))).otherwise(F.lit("")),
        F.when(has_inc, F.concat(F.lit("- Ganhos Totais Registrados nos Últimos "),
                                 F.coalesce(F.col("recent_months"), F.lit(0)).cast("string"),
                                 F.lit(" Meses:\n"),
                                 F.coalesce(F.col("recent_lines"), F.lit("")))).otherwise(F.lit("")),
        F.when(has_exp, warning).otherwise(F.lit("")))
    return base.select("account_id", text.alias("context"))


def report_brief(balance: DataFrame, concentration: DataFrame, overview: DataFrame,
                 attention: DataFrame, nearest: DataFrame, breakdown: DataFrame,
                 progress: DataFrame) -> DataFrame:
    """Per-account analysis brief: balance, income structure, savings progress,
    attention points, nearest goal, and a text summary listing sources,
    categories and goals."""
    label = F.coalesce(F.col("label"), F.lit(MISSING_TEXT))
    income_lines = _lines(breakdown.filter(F.col("side") == "income"), "rank",
                          F.concat(F.lit("- "), label, F.lit(": "), money_text(F.col("total")),
                                   F.lit("\n")), "income_lines")
    expense_lines = _lines(breakdown.filter(F.col("side") == "expense"), "rank",
                           F.concat(F.lit("- "), label, F.lit(": "), money_text(F.col("total")),
                                    F.lit("\n")), "expense_lines")
    goal_text = F.concat(
        F.lit("- "), F.coalesce(F.col("goal"), F.lit(MISSING_TEXT)), F.lit(": "),
        money_text(F.col("saved")), F.lit(" de "),
        F.coalesce(money_text(F.col("target")), F.lit(MISSING_TEXT)), F.lit(" ("),
        percent_text(progress_tenths(F.col("saved"), F.col("target"))), F.lit(")\n"))
    goal_w = Window.partitionBy("account_id").orderBy(F.col("saved").desc(),
                                                      F.col("goal").asc_nulls_last())
    goal_lines = _lines(progress.withColumn("_pos", F.row_number().over(goal_w)), "_pos",
                        goal_text, "goal_lines")
    flagged = attention.filter(F.col("flagged"))
    attention_list = flagged.groupBy("account_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("rank").alias("r"),
            F.coalesce(F.col("category"), F.lit(MISSING_TEXT)).alias("l")))).alias("_att"))
    base = (balance.select("account_id", "income", "expenses", "savings", "balance")
            .join(concentration.select("account_id", "n_sources", "main_source", "main_share"),
                  "account_id", "left")
            .join(overview.select("account_id", "overall_progress"), "account_id", "left")
            .join(attention_list, "account_id", "left")
            .join(nearest.select("account_id", F.col("goal").alias("nearest_goal")),
                  "account_id", "left")
            .join(income_lines, "account_id", "left")
            .join(expense_lines, "account_id", "left")
            .join(goal_lines, "account_id", "left"))
    brief = F.concat(
        F.lit("Saldo: "), money_text(F.col("balance")), F.lit("\n"),
        F.lit("Renda Total: "), money_text(F.col("income")), F.lit("\n"),
        F.coalesce(F.col("income_lines"), F.lit("Nenhuma fonte de renda foi registrada.\n")),
        F.lit("Gastos Totais: "), money_text(F.col("expenses")), F.lit("\n"),
        F.coalesce(F.col("expense_lines"), F.lit("")),
        F.lit("Metas de Poupança:\n"),
        F.coalesce(F.col("goal_lines"), F.lit("Nenhuma meta de poupança registrada.\n")))
    attention_col = F.coalesce(F.transform(F.col("_att"), lambda x: x["l"]),
                               F.array().cast("array<string>"))
    return base.select(
        "account_id", "balance",
        F.coalesce(F.col("n_sources"), F.lit(0)).cast("long").alias("n_sources"),
        "main_source", "main_share", "overall_progress",
        attention_col.alias("attention"), "nearest_goal",
        F.regexp_replace(brief, "\n$", "").alias("brief"))
