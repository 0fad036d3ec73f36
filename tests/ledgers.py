"""Small raw ledgers built by the tests (made-up entries, one or two accounts)."""

from __future__ import annotations

import datetime

from ledgerwise.schemas import EXPENSE_ENTRIES, INCOME_ENTRIES, SAVINGS_ENTRIES

TS = datetime.datetime(2024, 3, 31, 12, 0, 0)

# The application's sample expense file: category and amount per line.
SAMPLE_EXPENSES = [("Alimentação", "520"), ("Transporte", "180"), ("Lazer", "250"),
                   ("Moradia", "1200"), ("Educação", "300"), ("Saúde", "220"),
                   ("Serviços", "150"), ("Vestuário", "180"), ("Tecnologia", "350"),
                   ("Outros", "90")]


def expenses(spark, account=1, rows=SAMPLE_EXPENSES, date="2024-03-31", seq0=1):
    data = [(f"e{account}-{i}", account, seq0 + i, date, cat, amt, None, TS)
            for i, (cat, amt) in enumerate(rows)]
    return spark.createDataFrame(data, EXPENSE_ENTRIES)


def income(spark, account=1, rows=None):
    rows = rows or [("Salario fixo", "4000", "2024-01-05"), ("Freelance", "500", "2024-01-20"),
                    ("Freelance", "300", "2024-03-02"), ("Bonus", "200", "2024-03-15")]
    data = [(f"i{account}-{i}", account, 100 + i, d, src, amt, None, TS)
            for i, (src, amt, d) in enumerate(rows)]
    return spark.createDataFrame(data, INCOME_ENTRIES)


def savings(spark, account=1):
    rows = [("Viagem", "0", "1000"), ("Viagem", "400", "1000"), ("Viagem", "200", "1000"),
            ("Emergência", "0", "500"), ("Emergência", "500", "500"), ("Carro", "0", "20000")]
    data = [(f"s{account}-{i}", account, 200 + i, f"g-{goal}", "2024-02-01", goal, None, dep,
             tgt, "0", TS) for i, (goal, dep, tgt) in enumerate(rows)]
    return spark.createDataFrame(data, SAVINGS_ENTRIES)
