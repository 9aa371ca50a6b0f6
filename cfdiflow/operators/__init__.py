"""DataFrame-to-DataFrame jobs over documents, master data and the ledger."""
