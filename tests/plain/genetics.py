"""Reference implementations that process genotype sheets and instrument reports cell by cell."""

import re
from collections import defaultdict
from functools import cache
from itertools import count

import numpy as np

ID_HEADERS = dict(
    zip(
        ["fluidigm", "fish_id", "guid", "pop_id", "river_id"],
        ["Fluidigm#", "GenlabID", "Guid", "PopID", "Vassdrags#"],
    )
)
BASE_CODES = {"A": 1, "C": 2, "G": 3, "T": 4}


def header_names(cells):
    spacer_counter = count(1)
    for index, cell in enumerate(cells):
        prev_cell = cells[index - 1]
        if cell:
            yield cell if index < 5 else f"{cell}_Allele1"
        elif prev_cell and not prev_cell.startswith("skip"):
            yield f"{prev_cell}_Allele2"
        else:
            yield f"skip_{next(spacer_counter)}"


def _read_sheets(tables):
    for path, file in tables.files("sheets/*.tsv").items():
        if file["body"]:
            header, *lines = (
                line.split("\t") for line in re.split("\r?\n", file["body"])
            )
            yield path, header, lines


def headers(tables):
    for path, header, _ in _read_sheets(tables):
        for position, (raw_name, name) in enumerate(
            zip(header, header_names(header)), 1
        ):
            yield {
                "path": path,
                "position": position,
                "raw_name": raw_name,
                "name": name,
            }


def _encode_allele(cell):
    if re.fullmatch(" *[+-]?[0-9]+ *", cell):
        return int(cell) if -(2**31) <= int(cell) < 2**31 else None
    return (BASE_CODES | {"-": 0, "N": 0}).get(cell)


@cache
def long_rows(tables):
    rows = []
    for path, header, lines in _read_sheets(tables):
        names = list(header_names(header))
        if len(set(names)) < len(names) or not set(ID_HEADERS.values()) <= set(names):
            continue
        for row_number, line in enumerate(lines, 1):
            cells = {name: cell for name, cell in zip(names, line) if cell}
            ids = {column: cells.pop(name, None) for column, name in ID_HEADERS.items()}
            codes_by_gene = defaultdict(list)
            for name in sorted(cells):
                if not re.fullmatch("skip.+", name):
                    codes_by_gene[re.sub(r"_Allele\d", "", name, count=1)].append(
                        _encode_allele(cells[name])
                    )
            for gene, codes in codes_by_gene.items():
                alleles = {"allele1": codes[0], "allele2": codes[-1]}
                rows.append(
                    {
                        "path": path,
                        "row_number": row_number,
                        "gene": gene,
                        **ids,
                        **alleles,
                    }
                )
    return rows


@cache
def plate_rows(tables):
    def parse_allele(call, index):
        character = call[index : index + 1]
        if call.lower() == "no call":
            return 0
        return int(character) if character.isdigit() else BASE_CODES.get(character)

    rows = []
    for path, file in tables.files("plates/*.csv").items():
        blocks = (file["body"] or "").replace("\r", "").split("\n\n")
        lines = [
            line.split(",") for block in blocks[2:3] for line in block.split("\n")[2:]
        ]
        for line_no, cells in enumerate(lines[1:], 1):
            for column_no, (gene, call) in enumerate(zip(lines[0][2:], cells[2:]), 1):
                if call and cells[1] not in ("", "NTC"):
                    location = {
                        "path": path,
                        "line_no": line_no,
                        "column_no": column_no,
                    }
                    sample = {
                        "position": cells[0] or None,
                        "genlab_id": cells[1],
                        "gene": gene,
                    }
                    rows.append(
                        location
                        | sample
                        | {
                            "alle1": parse_allele(call, 0),
                            "alle2": parse_allele(call, 2),
                        }
                    )
    return rows


def call_genotype(*alleles):
    return tuple(sorted(alleles)) if set(alleles) <= {1, 2, 3, 4} else None


def calls_by_fish(rows):
    """Map each ``(path, row_number)`` key, in sorted order, to its called genotypes by gene."""
    genotypes = {
        key: {} for key in sorted({(row["path"], row["row_number"]) for row in rows})
    }
    for row in rows:
        if call := call_genotype(row["allele1"], row["allele2"]):
            genotypes[row["path"], row["row_number"]][row["gene"]] = call
    return genotypes


def resampled_pairs(genotypes):
    keys = list(genotypes)
    genes = sorted({gene for calls in genotypes.values() for gene in calls})
    matrix = np.array(
        [
            [np.dot(calls.get(g, (0, 0)), (10, 1)) for g in genes]
            for calls in genotypes.values()
        ]
    )
    for i, row in enumerate(matrix):
        both_called = (matrix > 0) & (row > 0)
        shared = both_called.sum(axis=1)
        mismatches = (both_called & (matrix != row)).sum(axis=1)
        for j in np.flatnonzero((shared >= 40) & (mismatches <= 2)):
            if j > i:
                values = (*keys[i], *keys[j], int(shared[j]), int(mismatches[j]))
                yield dict(
                    zip(
                        ["path_a", "row_a", "path_b", "row_b", "shared", "mismatches"],
                        values,
                    )
                )
