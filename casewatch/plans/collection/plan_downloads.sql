SELECT * FROM download_plan
