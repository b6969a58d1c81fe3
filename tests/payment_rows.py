"""Builders for synthetic payment feed records and CDC messages."""

import json


def record(arrival_seq: int, transaction_id: str | None, **fields) -> dict:
    payload = json.dumps({"transactionId": transaction_id, **fields})
    return {"arrival_seq": arrival_seq, "payload": payload}


def make_cdc_message(
    message_id: int, op: str, seq: int | None, transaction_id: str, **fields
) -> dict:
    row_image = {
        "before" if op == "d" else "after": {"transaction_id": transaction_id, **fields}
    }
    return {
        "message_id": message_id,
        "message": json.dumps({"op": op, "seq": seq, **row_image}),
    }
