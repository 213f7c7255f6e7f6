from kerbline.cli import discover_jobs, main
from kerbline.llm import queries

if __name__ == "__main__":
    main(named_jobs=discover_jobs(queries))
