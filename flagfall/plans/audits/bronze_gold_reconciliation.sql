SELECT * FROM reconciled
