"""Synthetic payments with known fraud patterns and edge-case rows, used as ground truth in model tests."""

import random
from pathlib import Path

from tests.odd_tables import NAN, EDGE_CASE_TEXTS, START, write_table


def tabular_odds(category: str | None, amount: float) -> float:
    """Return the fraud odds multiplier for a payment's category and amount."""
    return (10 if category == "🎮" else 1) * (10 if amount <= 3 or amount >= 150 else 1)


def write_fraud_pattern_tables(output_dir: Path) -> str:
    """Write the payments and payment feed tables with known fraud patterns.

    Fraud depends on the merchant, one category, and very small or large amounts. It is independent of age and gender.
    """
    rng = random.Random(11)

    def make_payment(row_id: int, *extra_genders: str) -> dict:
        merchant = rng.randrange(40)
        category = rng.choice(
            ["food", "fuel", "🎮", rng.choice([None, *EDGE_CASE_TEXTS])]
        )
        amount = rng.lognormvariate(3, 1.5)
        odds = 0.005 * (25 if merchant < 6 else 1) * tabular_odds(category, amount)
        return {
            "row_id": row_id,
            "customer": rng.choices(
                ["busy", None, f"C{rng.randrange(300)}"], [33, 2, 65]
            )[0],
            "merchant": rng.choices([f"M{merchant}", None], [98, 2])[0],
            "age": rng.choice([None, "10", "2", "U"]),
            "gender": rng.choice([None, *"FM" * 10, *extra_genders]),
            "category": category,
            "amount": rng.choices(
                [round(amount, 2), None, NAN, 0.0, -20.0, 1e6], [960, 10, 10, 10, 9, 1]
            )[0],
            "fraud": rng.choices(
                [int(rng.random() < odds / (1 + odds)), None, 2], [97, 2, 1]
            )[0],
        }

    feed = [
        {"message_id": i, "sent_at": START, **make_payment(10_000 + i, "X")}
        for i in range(1500)
    ]
    write_table(
        output_dir / "payments.parquet",
        [make_payment(row_id) for row_id in range(6000)],
    )
    write_table(output_dir / "payment_feed.parquet", feed + feed[::7])
    return str(output_dir)
