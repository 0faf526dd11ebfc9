"""Models that enrich the catalogue: fields, affiliations, author identities and citation counts."""
