SELECT DISTINCT bundle FROM taxonomy
