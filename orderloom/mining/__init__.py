"""Market basket analysis and identity resolution on the extract, covering relationships the star schema omits."""
