SELECT * FROM judged WHERE reasons <> ''
