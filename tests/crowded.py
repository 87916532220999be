"""Synthetic low-cardinality extractions with frequent ties, boundary values and skewed keys."""

import random
from datetime import date, timedelta
from pathlib import Path

from tests.builders import BASE_TIMESTAMP, file_row, invoice, item, write_extracted


def generate_dense_rows(count: int = 1500, seed: int = 7) -> list[dict]:
    rng = random.Random(seed)
    rows = [_generate_row(rng, index) for index in range(count)]
    return rows + rng.sample(rows, count // 20)


def write_dense_tables(data_dir: Path) -> None:
    write_extracted(data_dir / "extracted_documents.parquet", *generate_dense_rows())


def _generate_row(rng: random.Random, index: int) -> dict:
    ingested_at = BASE_TIMESTAMP + timedelta(
        rng.choice([0, 1, 30, 60, 61, 200]), hours=rng.choice([0, 11])
    )
    document_index = rng.choices([index, rng.randrange(index + 1), 0], [80, 15, 5])[0]
    return file_row(
        f"in/{rng.random():.8f}-{index}.pdf",
        document_id=file_row(str(document_index))["document_id"],
        source_modified_at=BASE_TIMESTAMP
        + timedelta(0, rng.randrange(900) * 30 + rng.choice([0, 0.5])),
        ingested_at=ingested_at,
        extracted_at=ingested_at + timedelta(hours=rng.randrange(72)),
        parsed_document=rng.choice([None, {"page_count": 2}, {"error": "damaged"}]),
        extracted_document=rng.choices(
            [_generate_extraction(rng), None, '{"response": {'], [48, 1, 1]
        )[0],
    )


def _generate_extraction(rng: random.Random) -> str:
    def choose_biased(common_value, *rare_values):
        return common_value if rng.random() < 0.75 else rng.choice(rare_values)

    doc_type = choose_biased(
        rng.choice(["invoice", "invoice", "purchase_order"]), "receipt", "receipt", None
    )
    order_number = rng.choice(
        [
            "PO-0",
            "po-0",
            f"PO-{rng.randrange(60)}",
            f"PO {rng.randrange(60)}",
            "N/A",
            "",
            None,
        ]
        + [f"{str(doc_type)[0]}{rng.randrange(9999)}"] * 6
    )
    invoice_number = choose_biased(
        f"I-{rng.randrange(400)}", "I-0", "i-0", "I/0", "I-1", "-", "", None
    )
    subtotal = choose_biased(
        rng.choice([95, 100, 100, 105]), 0, 94.99, 105.01, 99, 101, 60000, 250000
    )
    tax = choose_biased(None, 0, 0.5, 0.51, 8)
    issue_date = date(2023, 12, 1) + timedelta(
        rng.choice([0, 7, 8, 90, 91, 366, rng.randrange(400)])
    )
    prices = [choose_biased(10, 4.99, 5, 20, 20.01, 0) for _ in range(rng.randrange(4))]
    return invoice(
        document_type=doc_type,
        document_number=choose_biased(
            order_number if doc_type == "purchase_order" else "D-1", None, "D-2"
        ),
        invoice_number=None if doc_type == "purchase_order" else invoice_number,
        purchase_order_number=order_number,
        document_date=choose_biased(
            str(issue_date), str(issue_date), None, "2024-02-30"
        ),
        due_date=choose_biased(
            str(issue_date + timedelta(30)),
            None,
            "2024-12-01",
            "2024-12-31",
            "2024-10-02",
        ),
        currency=choose_biased("USD", " usd", "EUR", "", None),
        seller_name=choose_biased(
            "Großhandel", "GROSSHANDEL", "Acme", "Bolt", "", None
        ),
        buyer_name=choose_biased("Us", "US", "Them", None),
        payment_terms=choose_biased(
            "2/10 Net 30", "net1000 NET 15", "Due on receipt", "1/2/24 n", None
        ),
        notes=choose_biased(
            f"replaces invoice i-{rng.randrange(400)}.", None, "Replaces invoice ?"
        ),
        subtotal=choose_biased(subtotal, subtotal, subtotal, subtotal, None),
        tax_amount=tax,
        shipping_amount=None,
        discount_amount=None,
        total_amount=round(
            subtotal + (tax or 0) + choose_biased(0, 0, 0, 0.02, 0.03, -8, 12), 2
        ),
        line_items=[
            item(
                description=choose_biased("Ring", "ring ", "Bolt", "", None),
                quantity=choose_biased(3, 2, None),
                unit_price=price,
                amount=choose_biased(
                    round(3 * price, 2), round(2 * price, 2), -1, None
                ),
            )
            for price in prices
        ],
    )
