"""Tests for format-preserving, deterministic and reversible pseudonymisation. All PII is synthetic."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import create_documents_df, read_table_rows
from tests.support import create_df, get_physical_plan, setting
from twinledger.llm.feistel import FeistelCipher
from twinledger.llm.pseudonyms import date_format, pseudonymise, restore
from twinledger.llm.queries import SECRET_SETTING, pseudonymised_documents

SECRET = "made up for the test"
VALID_PII = {
    "Jo.doe+7@mail.example.com": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "+1 (212) 555-0147": "phone",
    "212-555-0147": "phone",
    "+44 20 7946 0958": "phone",
    "219-09-9999": "ssn",
    "192.0.2.45": "ip",
    "2020-02-29": "date",
    "02/29/2020": "date",
    "31.12.1999": "date",
}
INVALID_PII = """
    4111111111111112 666-12-3456 219-00-9999 900-12-3456 256.1.1.1 1.02.3.4 1.2.3.4.5 2021-02-29
    1899-12-31 13/13/2020 a4111111111111111 41111111111111110000 +44 nobody@localhost ٢٠٢٠-٠١-٠١
""".split()


def pseudonymise_texts(spark, texts, secret=SECRET):
    df = create_documents_df(spark, enumerate(texts)).select(
        "text", pseudonymise("text", secret)
    )
    return dict(df.collect())


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    terms = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(number)))
    )
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


@pytest.mark.parametrize("radices", [(7,), (17, 43), (3, 10, 2, 5, 4)])
def test_feistel_cipher_is_an_invertible_permutation(spark, radices):
    domain = [list(symbols) for symbols in product(*map(range, radices))]
    df = create_df(spark, "plain array<int>", [(symbols,) for symbols in domain])
    encrypted_col = FeistelCipher(SECRET).permute(
        col("plain"), lit(list(radices)), "test"
    )
    decrypted_col = FeistelCipher(SECRET, inverse=True).permute(
        encrypted_col, lit(list(radices)), "test"
    )
    plaintexts, ciphertexts, decrypted = zip(
        *df.select("plain", encrypted_col, decrypted_col).collect()
    )
    assert sorted(ciphertexts) == domain
    assert decrypted == plaintexts != ciphertexts


def test_pseudonyms_preserve_format_and_validity(spark):
    results = pseudonymise_texts(spark, [f"😀 ({value})." for value in VALID_PII])
    pseudonyms = {}
    for value, pii_type in VALID_PII.items():
        text, spans = results[f"😀 ({value})."]
        pseudonyms[value] = text.removeprefix("😀 (").removesuffix(").")
        assert spans == [(pii_type, 3, 3 + len(value))]
        assert pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)

    assert all(
        passes_luhn(pseudonyms[value])
        for value, pii_type in VALID_PII.items()
        if pii_type == "card"
    )
    assert IPv4Address(pseudonyms["192.0.2.45"])
    assert pseudonyms["Jo.doe+7@mail.example.com"].endswith("@mail.example.com")
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0147"]) == "1" + extract_digits(
        pseudonyms["212-555-0147"]
    )
    day = datetime.fromisoformat(pseudonyms["2020-02-29"])
    assert datetime.strptime(pseudonyms["02/29/2020"], "%m/%d/%Y") == day


def test_invalid_values_are_unchanged(spark):
    assert pseudonymise_texts(spark, INVALID_PII) == {
        value: (value, []) for value in INVALID_PII
    }


def test_pseudonyms_match_across_texts_but_differ_across_secrets(spark):
    texts = ["219-09-9999 first", "then 219-09-9999"]
    first, second = (pseudonymise_texts(spark, texts)[text].text for text in texts)
    assert (
        first[:11]
        == second[5:]
        != pseudonymise_texts(spark, texts, "another")[texts[0]].text[:11]
    )


def test_long_text_with_dense_pii_round_trips(spark):
    text = ", ".join(
        [*VALID_PII, *INVALID_PII, "2020-01-01T08:00", "665-01-0001", "667-99-9999"]
        * 60
    )
    docs_df = create_documents_df(spark, [(1, text)]).select(
        pseudonymise("text", SECRET).alias("new")
    )
    restored, spans = (
        docs_df.checkpoint()
        .select(restore(col("new.text"), SECRET), "new.spans")
        .first()
    )
    assert restored == text
    assert [text[start:end] for _, start, end in spans[-15:-3]] == list(VALID_PII)


def test_date_pseudonyms_match_across_formats_and_preserve_length(spark):
    def format_variants(day):
        slash_parts = (day.day, day.month) if day.day > 12 else (day.month, day.day)
        unpadded = f"{day.day}.{day.month}.{day.year} {slash_parts[0]}/{slash_parts[1]}/{day.year}"
        return f"{day} {day:%m/%d/%Y} {day:%m-%d-%Y} {unpadded}"

    days = [
        date(year, 1, 1) + timedelta(n)
        for year in (1900, 2000, 2099)
        for n in range(365)
    ]
    docs_df = create_documents_df(
        spark, enumerate(map(format_variants, days))
    ).repartition(8)
    docs_df = docs_df.select(
        "text", pseudonymise("text", SECRET)["text"].alias("new")
    ).checkpoint()
    rows = docs_df.withColumn("back", restore("new", SECRET)).collect()
    for text, pseudonymised, restored in rows:
        assert pseudonymised == format_variants(date.fromisoformat(pseudonymised[:10]))
        assert (restored, len(pseudonymised)) == (text, len(text))
    assert sum(text == pseudonymised for text, pseudonymised, _ in rows) <= 1


def test_iban_check_digits_are_recomputed_and_invalid_ibans_are_unchanged(spark):
    def compute_mod97(iban):
        characters = (iban[4:] + iban[:4]).replace(" ", "")
        return int("".join(str(int(character, 36)) for character in characters)) % 97

    valid_ibans = [
        "DE89 3704 0044 0532 0130 00",
        "DE89370400440532013000",
        "GB82WEST12345698765432",
    ]
    invalid_iban = "DE88 3704 0044 0532 0130 00"
    text = " EUR, ".join([*valid_ibans, invalid_iban])
    docs_df = create_documents_df(spark, [(1, text)]).select(
        pseudonymise("text", SECRET)["text"].alias("new")
    )
    pseudonymised, restored = (
        docs_df.checkpoint().select("new", restore("new", SECRET)).first()
    )
    spaced, compact, british, unchanged = pseudonymised.split(" EUR, ")
    assert (restored, shape(pseudonymised), unchanged) == (
        text,
        shape(text),
        invalid_iban,
    )
    assert (
        spaced.replace(" ", "") == compact
        and compute_mod97(compact) == compute_mod97(british) == 1
    )
    assert not any(iban in pseudonymised for iban in valid_ibans)


def test_phone_number_is_detected_before_trailing_digits(spark):
    phone = "+44 20 7946 0958"
    results = pseudonymise_texts(spark, [phone, f"{phone} 12345"])
    assert (
        results[f"{phone} 12345"].text
        == f"{results[phone].text} 12345"
        != f"{phone} 12345"
    )


def test_supports_custom_date_formats(spark):
    pseudonymised_col = pseudonymise("text", SECRET, [date_format("dd/MM/yyyy")])[
        "text"
    ]
    (date_text,) = (
        create_documents_df(spark, [(1, "25/12/2020")])
        .select(pseudonymised_col)
        .first()
    )
    assert datetime.strptime(date_text, "%d/%m/%Y") != datetime(2020, 12, 25)


def test_edge_case_texts_and_empty_input_are_unchanged(odd_docs, no_docs):
    pseudonymised_col = pseudonymise("text", SECRET)
    assert all(
        result == (text, [])
        for text, result in odd_docs.select("text", pseudonymised_col).collect()
    )
    assert no_docs.select(pseudonymised_col).isEmpty()


def test_corpus_pii_is_replaced_without_python_udfs(spark, typical_dir):
    with setting(spark, SECRET_SETTING, SECRET):
        result_df = pseudonymised_documents(spark, typical_dir)
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    pii_pattern = r"\S+@\S+|\+1 \(\d+\) [\d-]+|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    for row in read_table_rows(typical_dir, "documents"):
        pii_values = [
            v
            for v in re.findall(pii_pattern, row["text"])
            if not v.isdigit() or passes_luhn(v)
        ]
        text, n_replaced = results_by_id[row["doc_id"]][1:3]
        assert (n_replaced, shape(text)) == (len(pii_values), shape(row["text"]))
        assert (
            not any(value in text for value in pii_values)
            if pii_values
            else text == row["text"]
        )
    assert sum(row.n_replaced for row in results_by_id.values()) > 50
