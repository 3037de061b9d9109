"""Reading feeds and files, and writing tables that readers never see half-done."""
